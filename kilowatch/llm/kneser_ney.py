"""A modified Kneser-Ney byte n-gram language model (Chen and Goodman, 1998), trained and stored in Spark.

Bytes need no vocabulary and suit languages without spaces, and an n-gram of up to five bytes packs
directly into an integer code. No n-grams are pruned. Orders 1 and 2 are small regardless of corpus size
and are broadcast. Higher orders are sharded by the two bytes preceding an n-gram's last byte, so a single
shard holds every higher order needed to score an n-gram and never exceeds 17 million entries. Each task
builds sorted hash arrays from its shard.

The costs (negative log probabilities) of the most frequent n-grams are precomputed and broadcast, and
only the remaining n-grams are looked up in the shards. The number of broadcast n-grams affects the
query plan but never the perplexity.

The model supports k-fold scoring: each text is assigned to a fold by hash and scored with out-of-fold counts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.llm import workers
from kilowatch.llm.arrays import (
    distinct,
    find,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from kilowatch.llm.scratch import Scratch
from kilowatch.operators.joins import lookup
from kilowatch.workspace import stage

MAX_ORDER, MAX_FOLDS = 5, 16
# A code stores the fold in the bits above the n-gram bytes. For sorting, the text index is packed below both.
_FOLD_SHIFT = 8 * MAX_ORDER
_OWNER_BITS = np.uint64(60 - _FOLD_SHIFT)
_BROADCAST_ORDERS = 2
# Fixed-point scale. Costs are stored as integers so that sums do not depend on summation order.
_STEPS_PER_BIT = 2**20
_MAX_BUFFERED_NGRAMS = 2_000_000
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class HashArray:
    """A lookup table keyed by sorted 64-bit hashes of n-gram codes and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes, first_indices = np.unique(
            mix64(codes.astype(np.uint64)), return_index=True
        )
        return cls(hashes, values[first_indices])

    def get(self, codes: np.ndarray, default: float) -> np.ndarray:
        found, indices = find(self.hashes, mix64(codes.astype(np.uint64)))
        values = np.full(len(codes), default, self.values.dtype)
        values[found] = self.values[indices]
        return values


@dataclass(frozen=True)
class KneserNey:
    """A trained model. ``estimates`` holds each n-gram's ``size``, ``code``, ``discounted`` probability and context ``backoff`` weight."""

    order: int
    folds: int
    estimates: DataFrame
    low_orders: Broadcast
    frequent: Broadcast | None = None

    def costs(self, ngrams: DataFrame) -> DataFrame:
        """Return the ``cost`` of each distinct ``code``'s last byte, conditioned on the preceding bytes."""
        shard = F.col("code").bitwiseAND(_suffix_mask(3) - 255).alias("shard")
        high_orders = self.estimates.filter(F.col("size") > _BROADCAST_ORDERS).select(
            shard, "*"
        )
        compute_costs = partial(_compute_ngram_costs, self.order, self.low_orders)
        return workers.map_cogroups(
            ngrams.select(shard, "code"),
            high_orders,
            "shard",
            compute_costs,
            "code long, cost int",
        )

    def with_perplexity(
        self,
        rows: DataFrame,
        measure: Callable[[pa.RecordBatch], dict] | None = None,
        measure_schema: str = "",
    ) -> DataFrame:
        """Return the rows as a staged table, with binary ``text`` replaced by its per-byte ``perplexity``.

        An appended newline counts as one byte. ``measure`` can compute extra columns, declared in
        ``measure_schema``, in the same pass.
        """
        schema = ", ".join(
            filter(
                None,
                [
                    measure_schema,
                    "_length long, _cost long, _rare array<struct<code long, times long>>",
                ],
            )
        )
        score_batch = partial(_score, self.order, self.folds, self.frequent, measure)
        with Scratch(rows.sparkSession, "perplexity") as scratch:
            scored = workers.with_computed_columns(
                rows, {"text": F.col("text")}, score_batch, schema
            ).drop("text")
            scored, cost = scratch.stage(
                scored.withColumn("_row", F.monotonically_increasing_id())
            ), F.col("_cost")
            rare_ngrams = scored.select("_row", F.inline("_rare"))
            if not rare_ngrams.isEmpty():
                ngrams_with_costs = lookup(
                    rare_ngrams,
                    scratch.stage(self.costs(rare_ngrams.select("code").distinct())),
                    "code",
                )
                rare_costs = ngrams_with_costs.groupBy("_row").agg(
                    F.sum(F.col("times") * F.col("cost")).alias("_rare")
                )
                scored = scored.drop("_rare").join(rare_costs, "_row", "left")
                cost += F.coalesce("_rare", F.lit(0))
            perplexity = F.pow(2.0, cost / _STEPS_PER_BIT / F.col("_length"))
            return stage(
                scored.withColumn("perplexity", perplexity).drop(
                    "_row", "_length", "_cost", "_rare"
                )
            )


def ngram_codes(
    texts: list[bytes], order: int, folds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code of the n-gram ending at each byte and the n-gram count per text. Texts are padded with newlines."""
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    data = b"".join(b"\n" * (order - 1) + text + b"\n" for text in texts)
    byte_windows = np.ndarray((len(data) + 1,), ">u8", data + bytes(8), strides=(1,))
    codes = byte_windows[
        concat_ranges(lengths_to_offsets(lengths + order - 1)[:-1], lengths)
    ] >> np.uint64(64 - 8 * order)
    codes |= np.repeat(
        np.array(
            [assign_fold(text, folds) << _FOLD_SHIFT for text in texts], np.uint64
        ),
        lengths,
    )
    return codes, lengths


def assign_fold(text: bytes, folds: int) -> int:
    return xxhash.xxh3_64_intdigest(text) % folds


def train_kneser_ney(
    texts: DataFrame,
    order: int = MAX_ORDER,
    folds: int = 1,
    broadcast_ngrams: int = 1_000_000,
    row_filter: Callable[[pa.RecordBatch], np.ndarray] | None = None,
) -> KneserNey:
    """Train a model on the binary ``text`` column, optionally filtering each batch with the mask from ``row_filter``.

    With one fold, every text is scored against all counts; use more folds to score the training texts themselves.
    At most ``broadcast_ngrams`` costs are broadcast, at 12 bytes each. With no training data, the
    model is uniform over all 256 byte values.
    """
    if not (1 <= order <= MAX_ORDER and 1 <= folds <= MAX_FOLDS):
        raise ValueError(
            f"The order must be from 1 to {MAX_ORDER}, and the folds from 1 to {MAX_FOLDS}"
        )
    sc = texts.sparkSession.sparkContext
    with Scratch(texts.sparkSession, "kneser-ney") as scratch:
        partial_counts = workers.map_batches(
            texts,
            partial(_count_ngrams, order, folds, row_filter),
            "code long, count long",
        )
        in_fold_counts = scratch.stage(
            partial_counts.groupBy("code").agg(F.sum("count").alias("count"))
        )

        # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
        counts_by_order = [
            _out_of_fold_counts(in_fold_counts, folds).withColumn("size", F.lit(order))
        ]
        for size in range(order - 1, 0, -1):
            continuation_counts = (
                counts_by_order[-1]
                .groupBy(F.col("code").bitwiseAND(_suffix_mask(size)).alias("code"))
                .count()
            )
            counts_by_order.append(continuation_counts.withColumn("size", F.lit(size)))
        counts = scratch.stage(reduce(DataFrame.union, counts_by_order))
        discount_index = (
            F.shiftright("code", _FOLD_SHIFT) * order + F.col("size") - 1
        ).cast("int")
        counts_of_counts = {
            (i, count): n_ngrams
            for i, count, n_ngrams in counts.filter(F.col("count") <= 4)
            .groupBy(discount_index, "count")
            .count()
            .collect()
        }

        discounts = F.lit(
            [
                list(
                    _estimate_discounts(
                        [counts_of_counts.get((i, count), 0) for count in (1, 2, 3, 4)]
                    )
                )
                for i in range(folds * order)
            ]
        )
        discount = discounts[discount_index][F.least("count", F.lit(3)).cast("int") - 1]
        total, total_discount = (
            F.sum(column).over(Window.partitionBy("size", F.shiftright("code", 8)))
            for column in ("count", discount)
        )
        discounted = (F.col("count") - discount) / total
        estimates = stage(
            counts.select(
                "size",
                "code",
                discounted.alias("discounted"),
                (total_discount / total).alias("backoff"),
            )
        )

        low_orders = _build_lookup_tables(
            estimates.filter(F.col("size") <= _BROADCAST_ORDERS).toArrow(),
            range(1, min(order, _BROADCAST_ORDERS) + 1),
        )
        model = KneserNey(order, folds, estimates, sc.broadcast(low_orders))
        frequent = model.costs(
            _select_frequent_ngrams(in_fold_counts, broadcast_ngrams)
        ).toArrow()
    return replace(
        model,
        frequent=sc.broadcast(
            HashArray.of(
                workers.column(frequent, "code"), workers.column(frequent, "cost")
            )
        ),
    )


def _suffix_mask(size: int) -> int:
    """Return a bitmask that selects a code's fold and its last ``size`` bytes."""
    return MAX_FOLDS - 1 << _FOLD_SHIFT | 256**size - 1


def _out_of_fold_counts(counts: DataFrame, folds: int) -> DataFrame:
    if folds == 1:
        return counts
    fold = F.shiftright("code", _FOLD_SHIFT)
    ngram = F.col("code") % 2**_FOLD_SHIFT
    other_fold_codes = F.explode(
        F.array(
            *(
                (fold + offset) % folds * 2**_FOLD_SHIFT + ngram
                for offset in range(1, folds)
            )
        )
    )
    reassigned = counts.select(other_fold_codes.alias("code"), "count")
    return (
        reassigned
        if folds == 2
        else reassigned.groupBy("code").agg(F.sum("count").alias("count"))
    )


def _build_lookup_tables(
    estimates: pa.Table, sizes: range
) -> list[tuple[HashArray, HashArray]]:
    """Build two lookup tables per n-gram size: discounted probabilities by n-gram and backoff weights by context."""
    ngram_sizes, codes, discounted, backoff = (
        workers.column(estimates, name)
        for name in ("size", "code", "discounted", "backoff")
    )
    return [
        (
            HashArray.of(codes[mask], discounted[mask]),
            HashArray.of(codes[mask] >> 8, backoff[mask]),
        )
        for mask in (ngram_sizes == size for size in sizes)
    ]


def _compute_ngram_costs(
    order: int, low_orders: Broadcast, queries: pa.Table, shard: pa.Table
) -> workers.Columns:
    if not len(queries):
        return {}
    codes = workers.column(queries, "code")
    probabilities = 1 / 256
    for size, (discounted, backoffs) in enumerate(
        low_orders.value
        + _build_lookup_tables(shard, range(_BROADCAST_ORDERS + 1, order + 1)),
        1,
    ):
        ngrams = codes & _suffix_mask(size)
        probabilities = (
            discounted.get(ngrams, 0) + backoffs.get(ngrams >> 8, 1) * probabilities
        )
    return {
        "code": codes,
        "cost": np.rint(-_STEPS_PER_BIT * np.log2(probabilities)).astype(np.int32),
    }


def _score(
    order: int,
    folds: int,
    frequent: Broadcast,
    measure: Callable | None,
    rows: pa.RecordBatch,
) -> workers.Columns:
    """Return each text's partial cost from the broadcast n-grams, plus the rare n-grams that need a shard lookup."""
    codes, lengths = ngram_codes(rows["text"].to_pylist(), order, folds)
    codes = codes << _OWNER_BITS | np.repeat(
        np.arange(len(rows), dtype=np.uint64), lengths
    )
    codes.sort()
    ngrams = codes >> _OWNER_BITS
    starts, ends = find_runs(ngrams)
    codes ^= ngrams << _OWNER_BITS
    text_ids = codes.view(np.int64)
    costs = np.repeat(frequent.value.get(ngrams[starts], -1), ends - starts)

    rare_indices = np.flatnonzero(costs < 0)
    costs[rare_indices] = 0
    rare_indices = rare_indices[np.argsort(text_ids[rare_indices], kind="stable")]
    starts, ends = find_runs(text_ids[rare_indices], ngrams[rare_indices])
    rare_ngrams = pa.StructArray.from_arrays(
        [ngrams[rare_indices[starts]].view(np.int64), ends - starts], ["code", "times"]
    )
    rare_by_text = workers.lists(
        rare_ngrams,
        lengths_to_offsets(
            np.bincount(text_ids[rare_indices[starts]], minlength=len(rows))
        ),
    )
    partial_costs = np.bincount(text_ids, costs, len(rows)).astype(np.int64)
    return (measure(rows) if measure else {}) | {
        "_length": lengths,
        "_cost": partial_costs,
        "_rare": rare_by_text,
    }


def _count_ngrams(
    order: int,
    folds: int,
    row_filter: Callable | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[workers.Columns]:
    """Yield a task's partial n-gram counts, pre-aggregated in a bounded in-memory buffer."""
    buffer: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in workers.slice_batches(batches):
        texts = batch["text"].filter(row_filter(batch)) if row_filter else batch["text"]
        codes = np.sort(ngram_codes(texts.to_pylist(), order, folds)[0])
        starts, ends = find_runs(codes)
        buffer.append((codes[starts], ends - starts))
        if sum(len(codes) for codes, _ in buffer) > _MAX_BUFFERED_NGRAMS:
            buffer = [_merged(buffer)]
            if len(buffer[0][0]) > _MAX_BUFFERED_NGRAMS // 2:
                yield dict(zip(("code", "count"), buffer.pop()))
    if buffer:
        yield dict(zip(("code", "count"), _merged(buffer)))


def _merged(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    codes, counts = map(np.concatenate, zip(*partial_counts))
    shifted_codes, inverse = distinct(codes << _OWNER_BITS)
    return shifted_codes >> _OWNER_BITS, np.bincount(
        inverse, counts, len(shifted_codes)
    ).astype(np.int64)


def _select_frequent_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent n-grams, taking only whole count buckets.

    Counts up to 8 each have their own bucket; larger counts use log-scale buckets about 20% wide.
    """
    count, total = F.col("count"), 0
    bucket = F.when(count <= 8, count).otherwise(F.ceil(4 * F.log2(count / 8)) + 8)
    for bucket_id, bucket_size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (total := total + bucket_size) > limit:
            return counts.filter(bucket > bucket_id)
    return counts


def _estimate_discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    if all(counts_of_counts):
        ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = tuple(
            count
            - (count + 1)
            * ratio
            * counts_of_counts[count]
            / counts_of_counts[count - 1]
            for count in (1, 2, 3)
        )
        if all(discount > 0 for discount in discounts):
            return discounts
    return _FALLBACK_DISCOUNTS
