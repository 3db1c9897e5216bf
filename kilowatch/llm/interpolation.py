"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order. The mixture weights depend on the frequency of the token's contexts, and are
fitted by expectation-maximisation on leave-one-out counts: each training document in turn is removed
from the counts and predicted from the rest. No n-grams are pruned and the model is never collected to
a single node. N-grams are keyed by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.columns import quoted_col
from kilowatch.llm import workers
from kilowatch.llm.arrays import (
    GOLDEN_GAMMA,
    change_mask,
    distinct,
    find,
    mix64,
    lengths_to_offsets,
    find_runs,
    segment_sums,
    stable_argsort,
)
from kilowatch.llm.counting import Corpus
from kilowatch.llm.documents import text_bytes
from kilowatch.llm.scratch import Scratch
from kilowatch.llm.words import split_words
from kilowatch.workspace import materialize

MAX_ORDER = 5
_CHUNK_BYTES = 4 * 2**20
_START, _END = np.uint64(1), np.uint64(2)
# Context counts are bucketed by powers of four, and estimates are rounded to half powers of two.
_BUCKET_BITS = 4
_LEVEL_BITS = 7
_LEVELS_PER_BIT = 2
_EM_STEPS, _EM_TOLERANCE = 200, 1e-6


@dataclass(frozen=True)
class _TrainingTotals:
    """Token count, vocabulary size and document count of the training set."""

    tokens: int
    vocabulary: int
    documents: int


@dataclass(frozen=True)
class _MixtureWeights:
    """Weights of the uniform distribution and each n-gram order, aligned with the sorted ``buckets``."""

    buckets: np.ndarray
    weights: np.ndarray


def score_by_deleted_interpolation(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows where ``training`` is true and score every row. Returns one row per input row.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended, so an
    empty or null text has one token. Rows are not deduplicated. Output columns besides the id:

    * ``held_out``: whether the row was excluded from training (``training`` is false or null).
    * ``n_tokens``, ``n_known``: total and in-vocabulary token counts; ``train_tokens``: tokens in the training set.
    * ``score``: the log10 probability of the text. All out-of-vocabulary words share one vocabulary entry.
    * ``base_score``: the log10 probability under an add-one unigram model, as a baseline.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    is_training = F.coalesce(training, F.lit(False))
    input_df = docs.select(
        quoted_col(id_col).cast("long").alias("id"),
        is_training.alias("training"),
        text_bytes(text_col).alias("text"),
    )
    with Scratch(docs.sparkSession, "interpolation") as scratch:
        corpus = Corpus.store(input_df, scratch, _CHUNK_BYTES)
        counts = [
            corpus.count(partial(_count_training_ngrams, size))
            for size in range(1, order + 1)
        ]
        n_tokens, vocabulary_size = counts[0].agg(F.sum("total"), F.sum("keys")).first()
        totals = _TrainingTotals(
            n_tokens or 0, vocabulary_size or 0, input_df.filter("training").count()
        )
        mixtures = _fit_mixture_weights(corpus, counts, totals)
        schema = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        scores = materialize(
            corpus.map_counted(counts, partial(_score, totals, mixtures), schema)
        )
    return scores.withColumnRenamed("id", id_col)


def _fit_mixture_weights(
    corpus: Corpus, counts: list[DataFrame], totals: _TrainingTotals
) -> _MixtureWeights:
    """Count held-out predictions by bucket and quantized estimates, then fit each bucket's weights in a task.

    Quantization bounds each bucket's histogram size regardless of the corpus, and there are at most 16 buckets per context.
    """
    order = len(counts)
    events = corpus.map_counted(
        counts, partial(_count_held_out_events, totals), "event long, times long"
    )
    event_counts = events.groupBy("event").agg(F.sum("times").alias("times"))
    bucketed_counts = event_counts.withColumn(
        "bucket", F.shiftright("event", order * _LEVEL_BITS)
    )
    fit_bucket = partial(_maximise_likelihood, order, totals)
    fitted_rows = sorted(
        workers.map_groups(
            bucketed_counts,
            ["bucket"],
            fit_bucket,
            "bucket long, weights array<double>",
        ).collect()
    )
    weights = np.array([row.weights for row in fitted_rows]).reshape(-1, order + 1)
    return _MixtureWeights(
        np.array([row.bucket for row in fitted_rows], np.int64), weights
    )


class _Tokens:
    """The tokens of a chunk of documents, including end tokens."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        words = split_words(rows["text"], lower=True)
        self.offsets = lengths_to_offsets(words.counts + 1)
        self.owners = np.repeat(np.arange(len(rows)), words.counts + 1)
        self.training = workers.column(rows, "training")[self.owners]
        self.hashes = np.insert(words.hashes, words.offsets[1:], _END)

    def previous(self, values: np.ndarray, fill_value: object) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, size: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, left-padded with start tokens."""
        keys = lagged_hashes = self.hashes
        for _ in range(size - 1):
            lagged_hashes = self.previous(lagged_hashes, _START)
            keys = mix64(keys * GOLDEN_GAMMA + lagged_hashes)
        return keys


def _count_training_ngrams(
    size: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens(rows)
    keys, inverse_indices = distinct(tokens.ngrams(size))
    return keys, np.bincount(inverse_indices[tokens.training], minlength=len(keys))


def _compute_ml_estimates(
    tokens: _Tokens, counts: list[np.ndarray], total_tokens: object, n_documents: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its maximum-likelihood estimate at each order.

    Every occurrence of a context is followed by one token, so the context count equals the count of
    the (n-1)-gram ending at the previous position.
    """
    context_counts = [
        total_tokens,
        *(
            tokens.previous(lower_order_counts, n_documents)
            for lower_order_counts in counts[:-1]
        ),
    ]
    buckets = np.zeros(len(tokens.hashes), np.int64)
    for context_count in context_counts[1:]:
        buckets = buckets << _BUCKET_BITS | np.minimum(
            (np.frexp(context_count)[1] + 1) // 2, 2**_BUCKET_BITS - 1
        )
    return buckets, np.array(
        [
            count / np.maximum(context_count, 1)
            for count, context_count in zip(counts, context_counts)
        ]
    )


def _count_held_out_events(
    totals: _TrainingTotals, rows: pa.RecordBatch, chunk_totals: list[np.ndarray]
) -> workers.Columns:
    tokens, leave_one_out_counts = _Tokens(rows), []
    for size, key_totals in enumerate(chunk_totals, 1):
        keys = tokens.ngrams(size)
        sort_indices = stable_argsort(keys)
        sorted_keys = keys[sort_indices]
        starts, ends = find_runs(sorted_keys, tokens.owners[sort_indices])
        other_doc_counts = np.empty(len(keys), np.int64)
        other_doc_counts[sort_indices] = key_totals[
            np.cumsum(change_mask(sorted_keys)) - 1
        ] - np.repeat(ends - starts, ends - starts)
        leave_one_out_counts.append(np.maximum(other_doc_counts, 0))
    other_doc_tokens = totals.tokens - np.diff(tokens.offsets)[tokens.owners]
    events, estimates = _compute_ml_estimates(
        tokens, leave_one_out_counts, other_doc_tokens, max(totals.documents - 1, 0)
    )
    for estimate in estimates:
        level = (
            np.rint(
                -_LEVELS_PER_BIT * np.log2(np.where(estimate > 0, estimate, 1))
            ).astype(np.int64)
            + 1
        )
        events = events << _LEVEL_BITS | np.where(
            estimate > 0, np.clip(level, 1, 2**_LEVEL_BITS - 1), 0
        )
    events = np.sort(events[tokens.training])
    starts, ends = find_runs(events)
    return {"event": events[starts], "times": ends - starts}


def _valid_component_mask(
    buckets: np.ndarray, order: int, totals: _TrainingTotals
) -> np.ndarray:
    """Return a per-bucket mask of valid mixture components. A component with an unseen context is not a distribution."""
    shifts = _BUCKET_BITS * np.arange(order - 2, -1, -1)
    is_context_seen = buckets[:, None] >> shifts & 2**_BUCKET_BITS - 1 > 0
    return np.column_stack(
        [
            np.ones(len(buckets)),
            np.full(len(buckets), totals.tokens > 0),
            is_context_seen,
        ]
    )


def _maximise_likelihood(
    order: int, totals: _TrainingTotals, event_counts: pa.Table
) -> workers.Columns:
    event_counts = event_counts.sort_by("event")
    events = workers.column(event_counts, "event")
    frequencies = workers.column(event_counts, "times")
    bucket = workers.column(event_counts, "bucket")[:1]
    levels = (
        events[:, None] >> _LEVEL_BITS * np.arange(order - 1, -1, -1)
        & 2**_LEVEL_BITS - 1
    )
    estimates = np.where(levels > 0, np.exp2((1 - levels) / _LEVELS_PER_BIT), 0)
    component_probs = np.column_stack(
        [np.full(len(events), 1 / (totals.vocabulary + 1)), estimates]
    )
    valid_mask = _valid_component_mask(bucket, order, totals)[0]
    weights = valid_mask / valid_mask.sum()
    for _ in range(_EM_STEPS):
        # Add a pseudocount of 1 per valid component so that no weight drops to zero in a sparse bucket.
        expected_counts = (
            weights * ((frequencies / (component_probs @ weights)) @ component_probs)
            + valid_mask
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return {"bucket": bucket, "weights": [weights.tolist()]}


def _score(
    totals: _TrainingTotals,
    mixtures: _MixtureWeights,
    rows: pa.RecordBatch,
    chunk_totals: list[np.ndarray],
) -> workers.Columns:
    tokens = _Tokens(rows)
    counts = [
        key_totals[distinct(tokens.ngrams(size))[1]]
        for size, key_totals in enumerate(chunk_totals, 1)
    ]
    buckets, estimates = _compute_ml_estimates(
        tokens, counts, totals.tokens, totals.documents
    )

    # Buckets not seen in training fall back to uniform weights over their valid components.
    all_buckets = np.arange(2 ** (_BUCKET_BITS * (len(counts) - 1)))
    weights = _valid_component_mask(all_buckets, len(counts), totals)
    weights /= weights.sum(axis=1, keepdims=True)
    fitted_buckets, mixture_indices = find(mixtures.buckets, all_buckets)
    weights[fitted_buckets] = mixtures.weights[mixture_indices]

    probabilities = weights[buckets, 0] / (totals.vocabulary + 1)
    for size, estimate in enumerate(estimates, 1):
        probabilities += weights[buckets, size] * estimate
    baseline_probs = (counts[0] + 1) / (totals.tokens + totals.vocabulary + 1)
    return {
        "id": rows["id"],
        "held_out": ~workers.column(rows, "training"),
        "n_tokens": np.diff(tokens.offsets),
        "n_known": segment_sums(counts[0] > 0, tokens.offsets),
        "train_tokens": np.full(len(rows), totals.tokens),
        "base_score": segment_sums(np.log10(baseline_probs), tokens.offsets),
        "score": segment_sums(np.log10(probabilities), tokens.offsets),
    }
