"""Compute corpus-wide counts for each document's hashed keys without shuffling one row per key.

The corpus is staged once as compressed chunks. Each chunk pre-aggregates its keys and sends them as
sorted requests to the buckets that own their hash ranges. Each bucket sums the counts and responds
with only the totals, in request order. A key is therefore shuffled once per chunk regardless of its
frequency. The number of buckets scales with the corpus, which bounds per-task memory.

Large corpora add intermediate `routing` relays for tree aggregation. Each relay merges the requests of
a few senders, forwards them as if it were a single chunk, and distributes the responses. This prevents
a hot key from overloading a bucket, even if it occurs in every chunk.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from kilowatch.llm import workers
from kilowatch.llm.arrays import distinct, lengths_to_offsets, find_runs
from kilowatch.llm.routing import Level
from kilowatch.llm.scratch import Scratch
from kilowatch.operators.joins import get_shuffle_partitions

BUCKET_BYTES = 4 * 2**20
_MOST_FAN_OUT = 512
_QUESTIONS = "bucket int, chunk long, gaps binary, counts binary"
_ANSWERS = "chunk long, bucket int, totals binary, keys long, total long"

KeyCounts = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Corpus:
    """Staged chunks of rows with a binary ``text`` column. Staging keeps the chunks stable across retries."""

    scratch: Scratch
    chunks: DataFrame
    row_schema: pa.Schema
    rows: int
    buckets: int

    @classmethod
    def store(
        cls, rows: DataFrame, scratch: Scratch, chunk_bytes: int = workers.SLICE_BYTES
    ) -> "Corpus":
        """Pack the rows into chunks and stage them. Larger chunks duplicate fewer keys but need more task memory."""
        schema = to_arrow_schema(rows.schema)
        packed = workers.map_batches(
            rows,
            partial(_pack_chunks, schema, chunk_bytes),
            "chunk long, rows long, size long, packed binary",
        )
        chunks = scratch.stage(packed)
        row_count, total_bytes = chunks.agg(F.sum("rows"), F.sum("size")).first()
        num_buckets = max(
            get_shuffle_partitions(rows.sparkSession),
            math.ceil((total_bytes or 0) / BUCKET_BYTES),
        )
        return cls(
            scratch,
            chunks.select("chunk", "packed"),
            schema,
            row_count or 0,
            num_buckets,
        )

    def count(self, count_keys: KeyCounts) -> DataFrame:
        """Sum counts across the corpus. ``count_keys`` must return a chunk's sorted distinct keys and their counts.

        Pass the returned responses to `map_counted`. Their ``keys`` column sums to the number of keys
        with a count above zero, and their ``total`` column to the sum of all counts.
        """
        level = Level.first(self.buckets, _MOST_FAN_OUT)
        return _resolve_count_requests(
            workers.map_batches(
                self.chunks,
                partial(_emit_count_requests, self.row_schema, count_keys, level),
                _QUESTIONS,
            ),
            level,
            self.scratch,
        )

    def map_counted(
        self,
        responses: list[DataFrame],
        compute: Callable[[pa.RecordBatch, list[np.ndarray]], workers.Columns],
        schema: str,
    ) -> DataFrame:
        """Run ``compute`` on each chunk, passing the corpus-wide totals of its sorted keys from each `count` result."""
        tagged_responses = [
            df.select("chunk", "bucket", "totals", F.lit(index).alias("part"))
            for index, df in enumerate(responses)
        ]
        process_chunk = partial(_with_totals, self.row_schema, len(responses), compute)
        return workers.map_cogroups(
            self.chunks,
            reduce(DataFrame.union, tagged_responses),
            "chunk",
            process_chunk,
            schema,
        )


def _pack_chunks(
    schema: pa.Schema, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[workers.Columns]:
    partition_id = TaskContext.get().partitionId()
    for index, batch in enumerate(workers.slice_batches(batches, chunk_bytes)):
        packed = workers.pack_rows(batch.cast(schema))
        yield {
            "chunk": [partition_id << 32 | index],
            "rows": [len(batch)],
            "size": [batch.nbytes],
            "packed": [packed],
        }


def _resolve_count_requests(
    requests: DataFrame, level: Level, scratch: Scratch
) -> DataFrame:
    if level.is_last:
        return scratch.stage(
            workers.map_groups(requests, ["bucket"], _aggregate_requests, _ANSWERS)
        )
    with Scratch(requests.sparkSession, "relays") as relay_scratch:
        requests = relay_scratch.stage(
            requests.withColumn("relay", level.relay("bucket", F.col("chunk")))
        )
        responses = _resolve_count_requests(
            workers.map_groups(
                requests,
                ["relay"],
                partial(_forward_requests, level.next()),
                _QUESTIONS,
            ),
            level.next(),
            relay_scratch,
        )
        return scratch.stage(
            workers.map_cogroups(
                requests,
                responses.withColumnRenamed("chunk", "relay"),
                "relay",
                _distribute_responses,
                _ANSWERS,
            )
        )


def _emit_count_requests(
    schema: pa.Schema,
    count_keys: KeyCounts,
    level: Level,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[workers.Columns]:
    for batch in batches:
        for chunk, packed in zip(batch["chunk"], batch["packed"]):
            keys, counts = count_keys(workers.unpack_rows(packed.as_py(), schema))
            yield _build_requests(chunk.as_py(), keys, counts, level.parts(keys))


def _forward_requests(level: Level, requests: pa.Table) -> workers.Columns:
    keys, counts, _, _ = _merged(requests)
    return _build_requests(
        requests["relay"][0].as_py(),
        keys,
        counts,
        level.parts(keys, requests["bucket"][0].as_py()),
    )


def _build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, bucket_ids: np.ndarray
) -> workers.Columns:
    starts, ends = find_runs(bucket_ids)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    return {
        "bucket": bucket_ids[starts],
        "chunk": np.full(len(starts), sender),
        "gaps": [
            workers.pack_integers(deltas[start:end]) for start, end in zip(starts, ends)
        ],
        "counts": [
            workers.pack_integers(counts[start:end]) for start, end in zip(starts, ends)
        ],
    }


def _merged(requests: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, their summed counts, each requested key's index into them, and each request's offset."""
    request_keys = [
        np.cumsum(workers.unpack_integers(deltas))
        for deltas in requests["gaps"].to_pylist()
    ]
    counts = np.concatenate(
        [workers.unpack_integers(packed) for packed in requests["counts"].to_pylist()]
    )
    keys, inverse = distinct(np.concatenate(request_keys))
    return (
        keys,
        np.bincount(inverse, counts).astype(np.int64),
        inverse,
        lengths_to_offsets([len(block) for block in request_keys]),
    )


def _aggregate_requests(requests: pa.Table) -> workers.Columns:
    _, totals, inverse, offsets = _merged(requests)
    return _build_responses(
        requests, totals[inverse], offsets, np.count_nonzero(totals), totals.sum()
    )


def _distribute_responses(requests: pa.Table, responses: pa.Table) -> workers.Columns:
    _, _, inverse, offsets = _merged(requests)
    totals = np.concatenate(
        [
            workers.unpack_integers(packed)
            for packed in responses.sort_by("bucket")["totals"].to_pylist()
        ]
    )
    return _build_responses(
        requests,
        totals[inverse],
        offsets,
        *(workers.column(responses, name).sum() for name in ("keys", "total"))
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, offsets: np.ndarray, keys: int, total: int
) -> workers.Columns:
    is_first_row = np.arange(len(requests)) == 0
    return {
        "chunk": requests["chunk"],
        "bucket": requests["bucket"],
        "totals": [
            workers.pack_integers(totals[start:end])
            for start, end in zip(offsets, offsets[1:])
        ],
        "keys": is_first_row * keys,
        "total": is_first_row * total,
    }


def _with_totals(
    schema: pa.Schema,
    num_parts: int,
    compute: Callable,
    chunk: pa.Table,
    responses: pa.Table,
) -> workers.Columns:
    totals = [[np.zeros(0, np.uint64)] for _ in range(num_parts)]
    sorted_responses = responses.sort_by("bucket")
    for part, packed in zip(
        sorted_responses["part"].to_pylist(), sorted_responses["totals"].to_pylist()
    ):
        totals[part].append(workers.unpack_integers(packed))
    rows = workers.unpack_rows(chunk["packed"][0].as_py(), schema)
    return compute(rows, [np.concatenate(blocks).astype(np.int64) for blocks in totals])
