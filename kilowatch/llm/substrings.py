"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the minimum hash of its short word n-grams, so identical windows share a
minimiser and go to the same bucket. Adjacent windows usually share one too, so each such run is
shuffled as a single string instead of once per window (Li et al., "Memory Efficient Minimum Substring
Partitioning", VLDB 2013). Each bucket sorts its windows and compares them word by word, so hash
collisions cannot cause false positives.

Skew is limited in two ways. Duplicates within an input slice are resolved map-side and their text is
not shuffled; for a large corpus, the intermediate `routing` relays deduplicate their runs in the same
way. When many distinct windows share a hot minimiser, for example around a boilerplate line found in
a third of the corpus, each window is routed by its own hash instead.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm import workers
from kilowatch.llm.arrays import (
    change_mask,
    interval_mask,
    find,
    mix64,
    sort_by_hash_prefix,
    lengths_to_offsets,
    find_runs,
    segment_sums,
)
from kilowatch.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    document_key_columns,
    unwrap,
    wrap,
)
from kilowatch.llm.routing import Level
from kilowatch.llm.scratch import eager_shuffle_cleanup
from kilowatch.llm.words import Words, ngram_hashes, split_words
from kilowatch.operators.joins import lookup, get_shuffle_partitions
from kilowatch.workspace import materialize, stage

_MINIMISER_WORDS = 4
_BUCKET_WINDOWS, _MOST_FAN_OUT = 200_000, 2048
# Target number of windows sampled from each slice to detect hot minimisers.
_WINDOW_SAMPLE_STRIDE = 512
# Cap on the hot minimisers sent to every task (800 KB). The list only affects load balancing.
_MAX_HOT_MINIMISERS = 100_000
# A run of consecutive windows in one document. Its text is empty if the windows are known duplicates.
_RUN_SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("version", pa.int64()),
        ("start", pa.int32()),
        ("windows", pa.int32()),
        ("text", pa.binary()),
    ]
)
_BLOCK_SCHEMA = "bucket int, sender long, runs binary"


@dataclass(frozen=True)
class _RoutingPlan:
    window: int
    level: Level
    hot: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Words are split on ASCII
    whitespace, and duplicates are detected on the original input. The text column is replaced with
    the remaining text, preserving its spacing; null stays null. ``n_words`` and ``n_removed`` count
    input words, and ``removed_spans`` lists the removed word ranges (zero-based, end-exclusive).
    Duplicate rows get the same result and are not deduplicated against each other. Different
    texts with the same id are ordered by text hash.
    """
    spans_df = find_repeated_spans(select_keyed_texts(docs, id_col, text_col), window)
    keyed_df = wrap(docs, *document_key_columns(id_col, text_col))
    original_text = F.col("row")[text_col]
    deduped_df = workers.with_computed_columns(
        lookup(keyed_df, spans_df, DOCUMENT_KEY, "left"),
        {"text": original_text.cast("string").cast("binary"), "spans": F.col("spans")},
        _remove_spans,
        "kept binary, n_words long, n_removed long, removed_spans array<struct<start int, end int>>",
    )
    deduped_text = F.when(original_text.isNotNull(), F.col("kept").cast("string"))
    return unwrap(
        deduped_df,
        {text_col: deduped_text}
        | {name: F.col(name) for name in ("n_words", "n_removed", "removed_spans")},
    )


def find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return word ``spans``, packed as start * 2**32 + end, for each ``id`` and ``version`` that has duplicates."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    plan = _plan_routing(texts, window)
    # Sort so that a task retried after executor loss produces the same slices.
    blocks_df = workers.map_slices(
        texts.sortWithinPartitions(*DOCUMENT_KEY),
        partial(_partition_runs, plan),
        _BLOCK_SCHEMA,
    )
    while not plan.level.is_last:
        relayed_df = blocks_df.withColumn(
            "relay", plan.level.relay("bucket", F.col("sender"))
        )
        plan = replace(plan, level=plan.level.next())
        blocks_df = workers.map_groups(
            relayed_df, ["relay"], partial(_repartition_runs, plan), _BLOCK_SCHEMA
        )
    spans_df = workers.map_groups(
        blocks_df,
        ["bucket"],
        partial(_find_duplicate_spans, window),
        "id long, version long, span long",
    )
    with eager_shuffle_cleanup(texts.sparkSession):
        return stage(
            spans_df.groupBy(*DOCUMENT_KEY).agg(F.collect_set("span").alias("spans"))
        )


def _plan_routing(texts: DataFrame, window: int) -> _RoutingPlan:
    """Choose the bucket count from the total number of windows, and find the hot minimisers that would cause skew."""
    counts_df = workers.map_slices(
        texts.select("text"),
        partial(_sample_minimisers, window),
        "minimiser long, windows long",
    )
    totals_df = materialize(
        counts_df.groupBy("minimiser").agg(F.sum("windows").alias("windows"))
    )
    num_windows = totals_df.agg(F.max("windows")).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(num_windows / _BUCKET_WINDOWS),
    )
    hot_df = totals_df.dropna().filter(
        F.col("windows") > num_windows / (4 * num_buckets)
    )
    hot_minimisers = [
        row.minimiser
        for row in hot_df.orderBy(F.desc("windows"), "minimiser")
        .limit(_MAX_HOT_MINIMISERS)
        .collect()
    ]
    return _RoutingPlan(
        window,
        Level.first(num_buckets, _MOST_FAN_OUT),
        np.sort(np.array(hot_minimisers, np.int64).view(np.uint64)),
    )


def _sample_minimisers(window: int, texts: pa.RecordBatch) -> workers.Columns:
    """Estimate window counts per minimiser from an evenly spaced sample. The null minimiser holds the exact total."""
    words = split_words(texts["text"])
    minimisers = _compute_minimisers(words, window)[words.windows(window)]
    step = max(len(minimisers) // _WINDOW_SAMPLE_STRIDE, 1)
    sampled, counts = np.unique(
        minimisers[step - 1 :: step].view(np.int64), return_counts=True
    )
    return {
        "minimiser": [None, *sampled.tolist()],
        "windows": [len(minimisers), *(counts * step).tolist()],
    }


def _compute_minimisers(words: Words, window: int) -> np.ndarray:
    ngram_size = min(_MINIMISER_WORDS, window)
    minimisers = ngram_hashes(words.hashes, ngram_size)
    width = 1
    while step := min(width, window - ngram_size + 1 - width):
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        width = width + step
    return minimisers


def _partition_runs(plan: _RoutingPlan, texts: pa.RecordBatch) -> workers.Columns:
    """Split a sorted slice of documents into runs of windows and pack them by bucket."""
    texts = texts.filter(
        change_mask(*(workers.column(texts, name) for name in DOCUMENT_KEY))
    )
    words = split_words(texts["text"])
    window_starts = words.windows(plan.window)
    is_duplicate = _find_first_occurrences(
        words, window_starts, plan.window
    ) != np.arange(len(window_starts))
    runs, routing_keys = _build_runs(
        plan, texts, np.zeros(len(texts), np.int32), words, is_duplicate
    )
    task_context = TaskContext.get()
    return _pack_runs_by_bucket(
        runs,
        plan.level.parts(mix64(routing_keys)),
        task_context.partitionId() if task_context else 0,
    )


def _repartition_runs(plan: _RoutingPlan, blocks: pa.Table) -> workers.Columns:
    """Like `_partition_runs`, but for runs at a relay. A shared window's text is forwarded only for the earliest document."""
    input_runs = _unpack_distinct_runs(blocks)
    words = split_words(input_runs["text"])
    runs, routing_keys = _build_runs(
        plan,
        input_runs,
        workers.column(input_runs, "start"),
        words,
        _occurs_in_earlier_document(input_runs, words, plan.window),
    )
    known_duplicates = input_runs.filter(words.counts == 0)
    routing_keys = np.concatenate(
        [routing_keys, _scatter_routing_keys(known_duplicates)]
    )
    buckets = plan.level.parts(mix64(routing_keys), blocks["bucket"][0].as_py())
    return _pack_runs_by_bucket(
        pa.concat_batches([runs, known_duplicates]), buckets, blocks["relay"][0].as_py()
    )


def _build_runs(
    plan: _RoutingPlan,
    texts: pa.RecordBatch,
    offsets: np.ndarray,
    words: Words,
    is_duplicate: np.ndarray,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the runs in ``texts`` and their routing keys. ``offsets`` gives each text's word offset in its document."""
    window = plan.window
    window_starts = words.windows(plan.window)
    routing_keys = _compute_minimisers(words, window)[window_starts]
    is_hot, _ = find(plan.hot, routing_keys)
    if is_hot.any():
        routing_keys[is_hot] = ngram_hashes(words.hashes, window)[window_starts[is_hot]]
    row_indices = words.owners[window_starts]
    routing_keys[is_duplicate] = _scatter_routing_keys(texts)[row_indices[is_duplicate]]

    starts, ends = find_runs(row_indices, is_duplicate, routing_keys)
    byte_starts = words.starts[window_starts[starts]]
    byte_ends = np.where(
        is_duplicate[starts],
        byte_starts,
        words.ends[window_starts[ends - 1] + window - 1],
    )
    columns = [
        *(texts[name].take(row_indices[starts]) for name in DOCUMENT_KEY),
        window_starts[starts] + (offsets - words.offsets[:-1])[row_indices[starts]],
        ends - starts,
        [
            words.data[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ],
    ]
    return pa.record_batch(columns, schema=_RUN_SCHEMA), routing_keys[starts]


def _scatter_routing_keys(rows: pa.RecordBatch) -> np.ndarray:
    """Return routing keys for known duplicate runs. Keys differ even between documents with identical text."""
    return (workers.column(rows, "id") ^ workers.column(rows, "version")).view(
        np.uint64
    )


def _pack_runs_by_bucket(
    cut: pa.RecordBatch, buckets: np.ndarray, sender: int
) -> workers.Columns:
    order = np.argsort(buckets, kind="stable")
    cut, (starts, ends) = cut.take(order), find_runs(buckets[order])
    blocks = [workers.pack_rows(cut[start:end]) for start, end in zip(starts, ends)]
    return {
        "bucket": buckets[order][starts],
        "sender": np.full(len(blocks), sender),
        "runs": blocks,
    }


def _unpack_distinct_runs(blocks: pa.Table) -> pa.RecordBatch:
    """Unpack and deduplicate the runs in ``blocks``, sorted by document and position."""
    runs = pa.concat_batches(
        [
            workers.unpack_rows(block, _RUN_SCHEMA)
            for block in blocks["runs"].to_pylist()
        ]
    )
    runs = runs.sort_by([(name, "ascending") for name in _RUN_SCHEMA.names])
    return runs.filter(
        change_mask(*(workers.column(runs, name) for name in _RUN_SCHEMA.names[:4]))
    )


def _occurs_in_earlier_document(
    runs: pa.RecordBatch, words: Words, window: int
) -> np.ndarray:
    window_starts = words.windows(window)
    doc_ranks = np.cumsum(
        change_mask(*(workers.column(runs, name) for name in DOCUMENT_KEY))
    )[words.owners[window_starts]]
    return doc_ranks[_find_first_occurrences(words, window_starts, window)] != doc_ranks


def _find_duplicate_spans(window: int, blocks: pa.Table) -> workers.Columns:
    """Return the spans of a bucket's windows that occur in an earlier document or are already known duplicates."""
    runs = _unpack_distinct_runs(blocks)
    ids, versions, run_starts, run_lengths = (
        workers.column(runs, name) for name in _RUN_SCHEMA.names[:4]
    )
    words = split_words(runs["text"])
    duplicate_starts = words.windows(window)[
        _occurs_in_earlier_document(runs, words, window)
    ]
    match_starts, match_ends = find_runs(
        words.owners[duplicate_starts],
        duplicate_starts - np.arange(len(duplicate_starts)),
    )
    matched_indices = words.owners[duplicate_starts[match_starts]]
    known_duplicate_indices = np.flatnonzero(words.counts == 0)

    run_indices = np.concatenate([matched_indices, known_duplicate_indices])
    starts = run_starts[run_indices] + np.concatenate(
        [
            duplicate_starts[match_starts] - words.offsets[matched_indices],
            np.zeros_like(known_duplicate_indices),
        ]
    )
    ends = (
        starts
        + np.concatenate(
            [match_ends - match_starts, run_lengths[known_duplicate_indices]]
        )
        + window
        - 1
    )
    return {
        "id": ids[run_indices],
        "version": versions[run_indices],
        "span": starts << 32 | ends,
    }


def _find_first_occurrences(
    words: Words, window_starts: np.ndarray, window: int
) -> np.ndarray:
    """Return the index of the first exact occurrence of each window.

    Sorting by hash groups identical windows, earliest first. Windows that differ from the first in
    their group (hash collisions) are regrouped and compared in the next pass.
    """
    word_ids = words.exact_ids()
    first_occurrences = np.arange(len(window_starts))
    pending, hashes = sort_by_hash_prefix(
        ngram_hashes(mix64(word_ids.astype(np.uint64) + np.uint64(1)), window)[
            window_starts
        ]
    )
    while len(pending):
        is_group_start = change_mask(hashes)
        candidates = pending[is_group_start][
            np.cumsum(is_group_start)[~is_group_start] - 1
        ]
        pending = pending[~is_group_start]
        hashes = hashes[~is_group_start]
        pending_starts = window_starts[pending]
        candidate_starts = window_starts[candidates]
        is_match = np.ones(len(pending), bool)
        for offset in range(window):
            is_match &= (
                word_ids[offset:][pending_starts] == word_ids[offset:][candidate_starts]
            )
        first_occurrences[pending[is_match]] = candidates[is_match]
        pending = pending[~is_match]
        hashes = hashes[~is_match]
    return first_occurrences


def _remove_spans(rows: pa.RecordBatch) -> workers.Columns:
    words = split_words(rows["text"])
    spans, span_counts = workers.flatten_list_column(rows, "spans")
    base_offsets = np.repeat(words.offsets[:-1], span_counts)
    is_removed = interval_mask(
        len(words.starts),
        base_offsets + (spans >> 32),
        base_offsets + (spans & 0xFFFFFFFF),
    )
    span_starts, span_ends = find_runs(words.owners, is_removed)
    span_starts, span_ends = (
        span_starts[is_removed[span_starts]],
        span_ends[is_removed[span_starts]],
    )
    row_indices = words.owners[span_starts]
    first_words = words.offsets[row_indices]
    text_ends = words.text_offsets[row_indices + 1] - 1

    # Also remove the whitespace after each span, or before it if the span ends the text.
    is_suffix = span_ends == words.offsets[row_indices + 1]
    prev_word_ends = np.where(
        span_starts > first_words,
        words.ends[span_starts - 1],
        words.text_offsets[row_indices],
    )
    byte_starts = np.where(
        is_suffix, prev_word_ends, words.starts[span_starts]
    ).tolist()
    byte_ends = np.where(
        is_suffix, text_ends, words.starts[np.minimum(span_ends, len(is_removed) - 1)]
    ).tolist()

    span_offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(rows)))
    text_offsets = words.text_offsets.tolist()
    deduped_texts = []
    for row_idx, (low, high) in enumerate(
        zip(span_offsets.tolist(), span_offsets[1:].tolist())
    ):
        retained_ranges = zip(
            [text_offsets[row_idx], *byte_ends[low:high]],
            [*byte_starts[low:high], text_offsets[row_idx + 1] - 1],
        )
        deduped_texts.append(
            b"".join(words.data[start:end] for start, end in retained_ranges)
        )
    positions = [
        pa.array(bounds - first_words, pa.int32())
        for bounds in (span_starts, span_ends)
    ]
    return {
        "kept": deduped_texts,
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.offsets),
        "removed_spans": workers.lists(
            pa.StructArray.from_arrays(positions, ["start", "end"]), span_offsets
        ),
    }
