"""Align the output of a byte-level tokenizer and a SentencePiece tokenizer on the same texts.

Distillation between models with different vocabularies requires knowing which tokens cover the same
bytes. Token boundaries shared by both tokenizers split a text into *groups*, and the two tokens that
end at a shared boundary form a *link*.

Tokenisation dominates the cost, so the corpus is first deduplicated by shuffling on the full text.
Each distinct text is tokenised once, and its links are weighted by its number of copies. Map-side
aggregation means that even a text making up a third of the corpus is shuffled only once per task.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.columns import quoted_col
from kilowatch.llm import workers
from kilowatch.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from kilowatch.llm.documents import text_bytes
from kilowatch.llm.scratch import eager_shuffle_cleanup
from kilowatch.llm.tokenizer_pair import LAST_OF_A, LAST_OF_B, MARKS, TokenizerPair
from kilowatch.operators.joins import lookup
from kilowatch.workspace import materialize, stage

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_PACKED_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class Alignment:
    """An aligned corpus.

    * ``members``: each input row's id and the ``text_key`` of its text.
    * ``texts``: each distinct text's ``text_key``, number of ``copies`` and packed tokens.
    * ``pairs``: each linked ``id_a`` and ``id_b`` with its corpus-wide ``count``. ``best`` flags the
      pair with the highest count for its ``id_b``, including all ties.

    In every link, one token is a suffix of the other. The number of pairs is therefore bounded by the
    byte size of the two vocabularies regardless of corpus size, so ``pairs`` is safe to broadcast.
    """

    members: DataFrame
    texts: DataFrame
    pairs: DataFrame

    def groups(self) -> DataFrame:
        """Return ``copies`` and the ordered ``groups`` of ``ids_a`` and ``ids_b`` for each ``text_key``."""
        return _map_texts(
            self.texts,
            _list_groups,
            "text_key binary, copies long, groups array<struct<ids_a array<int>, ids_b array<int>>>",
        )

    def sequences(self, pair: TokenizerPair) -> DataFrame:
        """Return the full training sequences ``ids_a`` and ``ids_b`` and their ``links`` for each ``text_key``.

        Each link holds the zero-based token indices ``place_a`` and ``place_b`` at which both models have
        consumed the same bytes, and ``end``, the number of those bytes excluding the prefix space. All three
        arrays are empty for a text without tokens. ``pair`` must be the pair used to align the corpus.
        """
        lengths_a = pc.binary_length(pair.token_bytes[0]).to_numpy()
        schema = "text_key binary, ids_a array<int>, ids_b array<int>, links array<struct<place_a int, place_b int, end long>>"
        return _map_texts(self.texts, partial(_list_sequences, lengths_a), schema)

    def partners(self) -> DataFrame:
        """Return each linked ``id_b`` with its most frequent ``id_a`` (lowest on ties) and that pair's ``share`` of its ``links``."""
        best_id_a = F.min_by("id_a", F.struct(-F.col("count"), "id_a")).alias("id_a")
        return self.pairs.groupBy("id_b").agg(
            best_id_a,
            F.sum("count").alias("links"),
            (F.max("count") / F.sum("count")).alias("share"),
        )

    def measures(self) -> DataFrame:
        """Return the `MEASURES` for each ``text_key``, with its ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``.

        ``n_best`` counts the links whose pair is flagged ``best``, and ``count_sum`` sums the pair counts
        of all links. A text without tokens gets zeros and an empty ``groups`` string.
        """
        pairs = self.pairs.toArrow().sort_by(
            [("id_a", "ascending"), ("id_b", "ascending")]
        )
        id_a, id_b, count, best = (
            workers.column(pairs, name) for name in ("id_a", "id_b", "count", "best")
        )
        shared = self.texts.sparkSession.sparkContext.broadcast(
            (id_a.astype(np.int64) << 32 | id_b, count, best)
        )
        schema = ", ".join(
            ["text_key binary", *(f"{name} long" for name in MEASURES), "groups string"]
        )
        return _map_texts(self.texts, partial(_compute_measures, shared), schema)

    def by_document(self, per_text: DataFrame) -> DataFrame:
        """Join a DataFrame with one row per ``text_key`` back to the input row ids."""
        key_counts = self.texts.select("text_key", F.col("copies").alias("count"))
        return lookup(self.members, stage(per_text), "text_key", sizes=key_counts).drop(
            "text_key"
        )


def align_tokenizers(
    docs: DataFrame, pair: TokenizerPair, id_col: str = "doc_id", text_col: str = "text"
) -> Alignment:
    """Tokenise and align every distinct text, regardless of length, and count links across all rows.

    Special token names are treated as plain text. A text has no tokens if it is null or empty, or if
    either tokenizer's token bytes do not concatenate to a space followed by the text, as happens with
    U+2581 and invalid UTF-8. Every duplicate row is counted, ids may be null, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    text = text_bytes(text_col)
    distinct_texts = (
        docs.groupBy(text.alias("text"))
        .agg(F.count("*").alias("copies"))
        .withColumn("text_key", _text_key(F.col("text")))
    )
    with eager_shuffle_cleanup(spark):
        align = partial(_align_texts, spark.sparkContext.broadcast(pair))
        texts = stage(
            workers.map_slices(
                distinct_texts, align, "text_key binary, copies long, packed binary"
            )
        )

    partial_counts = _map_texts(texts, _count_links, "id_a int, id_b int, count long")
    totals = partial_counts.groupBy("id_a", "id_b").agg(F.sum("count").alias("count"))
    pairs = materialize(
        totals.withColumn(
            "best", F.col("count") == F.max("count").over(Window.partitionBy("id_b"))
        )
    )
    return Alignment(
        docs.select(quoted_col(id_col), _text_key(text).alias("text_key")), texts, pairs
    )


class _AlignmentGroups:
    """Alignment groups for a batch of packed texts. In group ``g``, A's tokens end at ``middles[g]`` and B's at ``ends[g]``."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        texts = [
            workers.unpack_integers(packed).view(np.int64)
            for packed in rows["text"].to_pylist()
        ]
        self.rows = rows
        self.codes = np.concatenate(texts)
        self.text_codes = lengths_to_offsets([len(codes) for codes in texts])
        markers = self.codes.astype(np.uint8) % MARKS
        self.middles = np.flatnonzero(markers == LAST_OF_A) + 1
        self.ends = np.flatnonzero(markers == LAST_OF_B) + 1
        self.text_groups = np.searchsorted(self.ends, self.text_codes, "right")

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct linked pairs, packed as ``id_a << 32 | id_b``, and each link's index into them."""
        dict_encoded = pa.array(
            self.codes[self.middles - 1] // MARKS << 32
            | self.codes[self.ends - 1] // MARKS
        ).dictionary_encode()
        return dict_encoded.dictionary.to_numpy(), dict_encoded.indices.to_numpy()

    def spelled(self) -> pa.Array:
        """Format each text's groups as a string, converting each distinct code only once.

        The last code of each text gets the unused marker, which suppresses the trailing separator.
        """
        codes = self.codes.astype(np.int32)
        codes[np.unique(self.text_codes)[1:] - 1] += 1
        dict_encoded = pa.array(codes).dictionary_encode()
        ids, markers = np.divmod(dict_encoded.dictionary.to_numpy(), MARKS)
        formatted = pc.binary_join_element_wise(
            pa.array(ids).cast(pa.string()),
            pa.array([",", "|", ";", ""]).take(markers),
            "",
        )
        return pc.binary_join(
            workers.lists(formatted.take(dict_encoded.indices), self.text_codes), ""
        )


def _text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _map_texts(texts: DataFrame, compute, schema: str) -> DataFrame:
    return workers.map_slices(
        texts.withColumnRenamed("packed", "text"),
        lambda rows: compute(_AlignmentGroups(rows)),
        schema,
        _PACKED_SLICE_BYTES,
    )


def _align_texts(shared: Broadcast, rows: pa.RecordBatch) -> workers.Columns:
    packed = [
        workers.pack_integers(
            codes.values.to_numpy() if codes.is_valid else np.zeros(0)
        )
        for codes in shared.value.align(rows["text"])
    ]
    return {"text_key": rows["text_key"], "copies": rows["copies"], "packed": packed}


def _count_links(groups: _AlignmentGroups) -> workers.Columns:
    pairs, pair_indices = groups.links()
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(
        counts,
        pair_indices,
        np.repeat(workers.column(groups.rows, "copies"), np.diff(groups.text_groups)),
    )
    return {"id_a": pairs >> 32, "id_b": pairs & 0xFFFFFFFF, "count": counts}


def _list_groups(groups: _AlignmentGroups) -> workers.Columns:
    starts = np.append(0, groups.ends)[:-1]
    ids = groups.codes // MARKS
    ranges = (starts, groups.middles - starts), (
        groups.middles,
        groups.ends - groups.middles,
    )
    group_structs = pa.StructArray.from_arrays(
        [
            workers.lists(ids[concat_ranges(*side)], lengths_to_offsets(side[1]))
            for side in ranges
        ],
        ["ids_a", "ids_b"],
    )
    return {
        "text_key": groups.rows["text_key"],
        "copies": groups.rows["copies"],
        "groups": workers.lists(group_structs, groups.text_groups),
    }


def _list_sequences(lengths_a: np.ndarray, groups: _AlignmentGroups) -> workers.Columns:
    starts = np.append(0, groups.ends)[:-1]
    ids = groups.codes // MARKS
    counts_a = groups.middles - starts
    counts_b = groups.ends - groups.middles
    ids_a = ids[concat_ranges(starts, counts_a)]
    ids_b = ids[concat_ranges(groups.middles, counts_b)]
    offsets_a = lengths_to_offsets(counts_a)
    offsets_b = lengths_to_offsets(counts_b)

    def to_text_offsets(offsets: np.ndarray) -> np.ndarray:
        return offsets[1:] - np.repeat(
            offsets[groups.text_groups[:-1]], np.diff(groups.text_groups)
        )

    link_positions = [
        to_text_offsets(offsets) - 1
        for offsets in (
            offsets_a,
            offsets_b,
            lengths_to_offsets(lengths_a[ids_a])[offsets_a],
        )
    ]
    return {
        "text_key": groups.rows["text_key"],
        "ids_a": workers.lists(ids_a, offsets_a[groups.text_groups]),
        "ids_b": workers.lists(ids_b, offsets_b[groups.text_groups]),
        "links": workers.lists(
            pa.StructArray.from_arrays(link_positions, ["place_a", "place_b", "end"]),
            groups.text_groups,
        ),
    }


def _compute_measures(shared: Broadcast, groups: _AlignmentGroups) -> workers.Columns:
    (corpus_pairs, counts, is_best), (pairs, pair_indices) = (
        shared.value,
        groups.links(),
    )
    corpus_indices = np.searchsorted(corpus_pairs, pairs)
    n_groups = np.diff(groups.text_groups)
    n_b = segment_sums(groups.ends - groups.middles, groups.text_groups)
    return {
        "text_key": groups.rows["text_key"],
        "n_a": np.diff(groups.text_codes) - n_b,
        "n_b": n_b,
        "n_groups": n_groups,
        "n_links": n_groups,
        "n_best": segment_sums(
            is_best[corpus_indices][pair_indices], groups.text_groups
        ),
        "count_sum": segment_sums(
            counts[corpus_indices][pair_indices], groups.text_groups
        ),
        "groups": groups.spelled(),
    }
