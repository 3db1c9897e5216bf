"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Signatures use improved consistent weighted sampling (Ioffe, ICDM 2010): two documents produce the
same sample with probability equal to their weighted Jaccard similarity. Documents that match on a
whole LSH band become candidate pairs, which are then verified by exact similarity.

A shingle's weight is its count times ``1 + ln(N / df) / ln(N)``. Boilerplate therefore gets at
least half the weight of unique text, and a page with a million near-duplicates still matches them:
an unweighted Jaccard similarity ``j`` implies a weighted similarity of at least ``j / (2 - j)``.

Bucket sizes are not capped. Members are first compared with the bucket's pivot (its minimum node),
which resolves nearly all of them. If a bucket still spans several clusters, the remaining pairs are
compared in tiles of bounded size, and each tile emits only the edges that merge two clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm import workers
from kilowatch.llm.arrays import (
    GOLDEN_GAMMA,
    change_mask,
    distinct,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    segment_sums,
    stable_argsort,
)
from kilowatch.llm.clusters import (
    SpanningForest,
    assign_tiles,
    with_component,
    with_min_rank,
)
from kilowatch.llm.counting import Corpus
from kilowatch.llm.documents import (
    DOCUMENT_KEY,
    MAX_ID,
    select_keyed_texts,
    document_key_columns,
    unwrap,
    wrap,
)
from kilowatch.llm.scratch import Scratch
from kilowatch.llm.words import ngram_hashes, split_words
from kilowatch.operators.joins import lookup
from kilowatch.workspace import materialize

_TILE_ROWS, _TILE_SHINGLES = 512, 500_000
_DRAW_BITS, _SHINGLES_AT_ONCE = 12, 256
_ROUNDING_TOLERANCE = 1e-9
_BAG_DTYPE = np.dtype([("key", "<u8"), ("weight", "<f4")])


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters. The defaults give 0.9999 recall at the threshold, and higher recall above it."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5
    seed: int = 0


def cluster_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``class_id``, the minimum id in each document's transitive near-duplicate cluster, and ``class_size``.

    ``kept`` marks the cluster's representative. Text is split on ASCII whitespace and A to Z are
    lowercased. A text shorter than the shingle size becomes a single shingle, so it only matches
    texts with the same word sequence; all texts without words, including nulls, form one cluster.
    Duplicate rows get the same result, and each counts towards the cluster size.
    """
    joined = lookup(
        wrap(docs, *document_key_columns(id_col, text_col)),
        _compute_clusters(docs, settings, id_col, text_col),
        DOCUMENT_KEY,
        "left",
    )
    return unwrap(
        joined,
        {
            "class_id": F.nullif(F.coalesce("class_id", "id"), F.lit(MAX_ID)),
            "class_size": F.coalesce("members", F.lit(1)),
            "kept": F.coalesce("kept", F.lit(True)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return exactly one row per `cluster_near_duplicates` cluster, even if the input has duplicate rows.

    Among rows with the same id and text, the one whose JSON representation sorts first is kept.
    """
    clusters = _compute_clusters(docs, settings, id_col, text_col)
    rows = wrap(docs, *document_key_columns(id_col, text_col))
    is_duplicated = F.col("copies") > 1
    deduplicated = lookup(
        rows,
        clusters.filter(~F.col("kept") | is_duplicated).select(*DOCUMENT_KEY),
        DOCUMENT_KEY,
        "anti",
    )
    duplicate_keys = clusters.filter(F.col("kept") & is_duplicated).select(
        *DOCUMENT_KEY
    )
    if not duplicate_keys.isEmpty():
        first_row = F.min_by(
            "row", F.to_json("row", {"ignoreNullFields": "false"})
        ).alias("row")
        deduplicated = deduplicated.unionByName(
            lookup(rows, duplicate_keys, DOCUMENT_KEY, "semi")
            .groupBy(*DOCUMENT_KEY)
            .agg(first_row)
        )
    return unwrap(deduplicated, {})


def _compute_clusters(
    docs: DataFrame, settings: MinHashSettings, id_col: str, text_col: str
) -> DataFrame:
    """Return ``class_id``, ``members``, ``kept`` and the row count ``copies`` for each document that may have a near-duplicate."""
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        corpus = Corpus.store(select_keyed_texts(docs, id_col, text_col), scratch)
        doc_frequencies = corpus.count(partial(_count_document_frequencies, settings))
        schema = "id long, version long, node long, shingles int, bag binary, bands array<long>"
        sketches = scratch.stage(
            corpus.map_counted(
                [doc_frequencies],
                partial(_compute_sketches, settings, corpus.rows),
                schema,
            )
        )

        # Documents with identical shingle bags share a node, so only one copy of the bag is needed.
        nodes = scratch.stage(
            sketches.filter(F.col("bag").isNotNull())
            .dropDuplicates(["node"])
            .drop(*DOCUMENT_KEY)
        )
        edges = _find_verified_edges(nodes, settings.threshold, scratch)
        members = sketches.groupBy(*DOCUMENT_KEY, "node").agg(
            F.count("*").alias("copies")
        )
        ranked = with_min_rank(
            with_component(materialize(members), edges), F.struct(*DOCUMENT_KEY)
        )
        is_representative = F.col("least") == F.struct(*DOCUMENT_KEY)
        return materialize(
            ranked.select(
                *DOCUMENT_KEY,
                F.col("least.id").alias("class_id"),
                "members",
                is_representative.alias("kept"),
                "copies",
            )
        )


def _find_verified_edges(
    nodes: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return verified edges that give the same connected components as verifying every candidate pair."""
    # A long document counts as several rows of a tile, capped at one full side of the tile.
    cost = F.least(
        F.greatest(F.col("shingles") / (_TILE_SHINGLES / _TILE_ROWS), F.lit(1)),
        F.lit(_TILE_ROWS),
    )
    banded = nodes.select(
        "node", cost.alias("cost"), F.explode("bands").alias("bucket")
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    members = scratch.stage(
        lookup(banded, materialize(bucket_stats.filter(F.col("size") > 1)), "bucket")
    )

    is_pivot = F.col("node") == F.col("pivot")
    pivot_groups = members.select(
        F.col("pivot").alias("group"),
        "node",
        "cost",
        F.col("node").alias("component"),
        is_pivot.alias("left"),
    )
    edges = scratch.stage(
        _compare_candidates(
            materialize(pivot_groups.distinct()).withColumn("right", ~F.col("left")),
            nodes,
            threshold,
        )
    )

    remaining = materialize(
        with_component(members.filter((F.col("size") > 2) & ~is_pivot), edges)
    )
    component_sizes = remaining.groupBy("bucket", "component").count()
    unresolved_buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.count("*").alias("classes"),
    )
    unresolved_buckets = materialize(unresolved_buckets.filter(F.col("classes") > 1))
    if unresolved_buckets.isEmpty():
        return edges
    is_outside_largest = (F.col("component") != F.col("largest")).alias("left")
    remaining = materialize(
        lookup(remaining, unresolved_buckets, "bucket").select(
            F.col("bucket").alias("group"),
            "node",
            "cost",
            "component",
            is_outside_largest,
        )
    )
    return edges.union(
        scratch.stage(
            _compare_candidates(
                remaining.withColumn("right", F.lit(True)), nodes, threshold
            )
        )
    )


def _compare_candidates(
    members: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return edges connecting the ``left`` and ``right`` members of each ``group`` that meet the similarity threshold."""
    tiled = assign_tiles(members, nodes.select("node", "bag"), _TILE_ROWS)
    return workers.map_groups(
        tiled, ["group", "tile"], partial(_compare_tile, threshold), "a long, b long"
    )


def _compare_tile(threshold: float, tile: pa.Table) -> workers.Columns:
    bags = [np.frombuffer(bag, _BAG_DTYPE) for bag in tile["bag"].to_pylist()]
    lengths = np.array([len(bag) for bag in bags])
    offsets = lengths_to_offsets(lengths)
    shingles = np.concatenate(bags)
    keys, key_indices = distinct(shingles["key"].copy())
    weights = shingles["weight"].astype(np.float64)
    totals = segment_sums(weights, offsets)

    is_left, is_right, nodes = (
        workers.column(tile, name) for name in ("left", "right", "node")
    )
    forest = SpanningForest(workers.column(tile, "component"))
    dense_weights = np.zeros(len(keys))
    for row in np.flatnonzero(is_left):
        passes_size_filter = np.minimum(totals, totals[row]) >= (
            threshold - _ROUNDING_TOLERANCE
        ) * np.maximum(totals, totals[row])
        candidates = np.flatnonzero(
            is_right & passes_size_filter & (forest.trees != forest.trees[row])
        )
        if len(candidates):
            row_slice = slice(offsets[row], offsets[row + 1])
            candidate_positions = concat_ranges(
                offsets[candidates], lengths[candidates]
            )
            dense_weights[key_indices[row_slice]] = weights[row_slice]
            intersection = segment_sums(
                np.minimum(
                    dense_weights[key_indices[candidate_positions]],
                    weights[candidate_positions],
                ),
                lengths_to_offsets(lengths[candidates]),
            )
            dense_weights[key_indices[row_slice]] = 0
            forest.link(
                row,
                candidates[
                    intersection
                    >= (threshold - _ROUNDING_TOLERANCE)
                    * (totals[row] + totals[candidates] - intersection)
                ],
            )
    src, dst = forest.ends()
    return {"a": nodes[src], "b": nodes[dst]}


def _count_shingles(
    settings: MinHashSettings, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct (shingle, document) pair and its count, sorted by shingle."""
    words = split_words(rows["text"], lower=True)
    shingle_size = settings.shingle_words
    window_starts = words.windows(shingle_size)
    short_docs = np.flatnonzero(words.counts < shingle_size)
    short_doc_hashes = [
        xxhash.xxh3_64_intdigest(
            words.hashes[words.offsets[row] : words.offsets[row + 1]].tobytes()
        )
        for row in short_docs
    ]
    keys = np.concatenate(
        [
            ngram_hashes(words.hashes, shingle_size)[window_starts],
            np.array(short_doc_hashes, np.uint64),
        ]
    )
    order = stable_argsort(keys)
    keys = keys[order]
    doc_indices = np.concatenate([words.owners[window_starts], short_docs])[order]
    starts, ends = find_runs(keys, doc_indices)
    return keys[starts], doc_indices[starts], ends - starts


def _count_document_frequencies(
    settings: MinHashSettings, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    keys, _, _ = _count_shingles(settings, rows)
    starts, ends = find_runs(keys)
    return keys[starts], ends - starts


def _compute_sketches(
    settings: MinHashSettings,
    documents: int,
    rows: pa.RecordBatch,
    totals: list[np.ndarray],
) -> workers.Columns:
    """Return the shingle bag and band hashes of each document with enough shared weight to have a near-duplicate.

    A shingle unique to one document cannot be in any intersection, so documents with more than
    ``1 - threshold`` of their weight in such shingles can be pruned without losing any pairs.
    """
    keys, doc_indices, counts = _count_shingles(settings, rows)
    doc_frequencies = totals[0][np.cumsum(change_mask(keys)) - 1]
    weights = (
        counts * (1 + np.log(documents / doc_frequencies) / np.log(max(documents, 2)))
    ).astype(np.float32)
    shared_weight, total_weight = (
        np.bincount(doc_indices, values, len(rows))
        for values in (weights * (doc_frequencies > 1), weights)
    )
    is_candidate = (
        shared_weight >= (settings.threshold - _ROUNDING_TOLERANCE) * total_weight
    )

    selected = np.flatnonzero(is_candidate[doc_indices])
    selected = selected[np.argsort(doc_indices[selected], kind="stable")]
    bags = np.empty(len(selected), _BAG_DTYPE)
    bags["key"], bags["weight"] = keys[selected], weights[selected]
    sketches = list(
        _deduplicate_bags(
            settings,
            [bags[start:end] for start, end in zip(*find_runs(doc_indices[selected]))],
        )
    )
    columns = dict(zip(("node", "shingles", "bag", "bands"), map(list, zip(*sketches))))
    return columns and columns | {
        name: rows[name].filter(is_candidate) for name in DOCUMENT_KEY
    }


def _deduplicate_bags(
    settings: MinHashSettings, bags: list[np.ndarray]
) -> Iterator[tuple]:
    seen = set()
    for bag in bags:
        bag_bytes = bag.tobytes()
        node = xxhash.xxh3_64_intdigest(bag_bytes) - 2**63
        if node in seen:
            yield node, len(bag), None, None
        else:
            seen.add(node)
            yield node, len(bag), bag_bytes, _compute_band_hashes(
                settings, compute_weighted_minhash(bag["key"], bag["weight"], settings)
            )


def _compute_band_hashes(settings: MinHashSettings, signature: np.ndarray) -> list[int]:
    band_hashes = np.arange(settings.bands, dtype=np.uint64)
    for samples in signature.reshape(settings.band_samples, settings.bands):
        band_hashes = mix64(band_hashes * GOLDEN_GAMMA + samples)
    return band_hashes.view(np.int64).tolist()


def compute_weighted_minhash(
    keys: np.ndarray, weights: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    """Return one bag's weighted MinHash signature. Each sample hashes the selected key and its quantized log weight."""
    count = settings.bands * settings.band_samples
    gamma_table, uniform_table, exp_table_a, exp_table_b = _build_random_tables(
        count, settings.seed
    )
    min_scores = np.full(count, np.inf)
    signature = np.zeros(count, np.uint64)
    columns = np.arange(count)
    for start in range(0, len(keys), _SHINGLES_AT_ONCE):
        chunk = keys[start : start + _SHINGLES_AT_ONCE]
        rows = [
            (
                chunk >> np.uint64(_DRAW_BITS * i) & np.uint64(2**_DRAW_BITS - 1)
            ).astype(np.intp)
            for i in range(4)
        ]
        r = gamma_table[rows[0]]
        beta = uniform_table[rows[1]]
        log_weights = np.log(
            weights[start : start + _SHINGLES_AT_ONCE], dtype=np.float32
        )
        levels = np.floor(log_weights[:, None] / r + beta)
        scores = np.log(exp_table_a[rows[2]] + exp_table_b[rows[3]]) - r * (
            levels - beta + 1
        )
        min_indices = scores.argmin(axis=0)
        is_new_min = scores[min_indices, columns] < min_scores
        min_scores[is_new_min] = scores[min_indices, columns][is_new_min]
        signature[is_new_min] = (
            chunk[min_indices]
            + levels[min_indices, columns].astype(np.int64).view(np.uint64)
            * GOLDEN_GAMMA
        )[is_new_min]
    return signature


@cache
def _build_random_tables(count: int, seed: int) -> tuple[np.ndarray, ...]:
    """Build one Gamma(2), one uniform and two exponential random tables, with rows indexed by bits of a key."""
    rng = np.random.default_rng(seed)
    shape = (2**_DRAW_BITS, count)
    tables = (
        rng.gamma(2, size=shape),
        rng.random(shape),
        rng.exponential(size=shape),
        rng.exponential(size=shape),
    )
    return tuple(table.astype(np.float32) for table in tables)
