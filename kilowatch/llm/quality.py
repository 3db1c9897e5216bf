"""A Bradley-Terry quality classifier trained on pairwise preferences.

A document's strength is a weighted sum of features derived only from its text. The probability that
one document is preferred to another is the logistic function of their difference in strength, and the
weights minimise the logistic loss over pairs of higher- and lower-labelled documents. Strengths only
define a ranking, so the acceptance threshold is a quantile of the strengths across the corpus.
"""

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.columns import quoted_col
from kilowatch.llm import signals, workers
from kilowatch.llm.arrays import segment_sums
from kilowatch.llm.documents import text_bytes
from kilowatch.llm.words import split_words

ACCEPTANCE_THRESHOLD = 0.3
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    signals.SYMBOLS,
    b".,;:",
    b"!?",
    string.punctuation.encode(),
    b" \t",
    b"\n",
)
_KNOT_QUANTILES = (0.03, 0.25, 0.75, 0.9)
_NEWTON_STEPS, _CLIP = 30, 6
_BINS_PER_UNIT, _STRENGTH_LIMIT = 64, 64


@dataclass(frozen=True)
class Ranker:
    """A fitted model, including each training example's strength and whether it has the highest label."""

    knots: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    example_strengths: np.ndarray
    example_is_good: np.ndarray

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return (
            _build_design_matrix(features, self.knots, self.centre, self.scale)
            @ self.weights
            if len(self.weights)
            else np.zeros(len(features))
        )


def fit_ranker(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled: int = 20_000,
    num_pairs: int = 50_000,
    l2_penalty: float = 1e-2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Ranker:
    """Fit a ranker on at most ``max_labelled`` rows of ``labels``, sampled by id hash.

    Training uses ``num_pairs`` random pairs in which the higher label is preferred. Null labels and ids
    are dropped, duplicate labels count once, and conflicting labels are all kept. If several texts share
    an id, only the one with the lexicographically smallest feature vector is used. With fewer than two
    distinct labels, nothing is fitted and all strengths are 0.
    """
    valid_labels = (
        labels.select(
            quoted_col(id_col).alias("id"),
            quoted_col(label_col).cast("double").alias("label"),
        )
        .dropna()
        .distinct()
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("id"), "id", "label").limit(
        max_labelled
    )
    texts = docs.select(
        quoted_col(id_col).alias("id"), text_bytes(text_col).alias("text")
    ).join(F.broadcast(sampled_labels), "id")
    with_features = workers.with_computed_columns(
        texts, {"text": F.col("text")}, _feature_column, "features array<double>"
    )
    examples = (
        with_features.groupBy("id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    examples = examples.sort_by([("id", "ascending"), ("label", "ascending")])
    label_values = workers.column(examples, "label")
    if len(set(label_values.tolist())) < 2:
        return Ranker(*[np.zeros(0)] * 6)

    features = workers.flatten_list_column(examples, "features")[0].reshape(
        len(label_values), -1
    )
    knots = np.quantile(features, _KNOT_QUANTILES, axis=0)
    expanded_features = _add_hinge_features(features, knots)
    centre = expanded_features.mean(axis=0)
    scale = expanded_features.std(axis=0) + 1e-3
    design_matrix = _build_design_matrix(features, knots, centre, scale)
    preferred, rejected = _sample_preference_pairs(label_values, num_pairs)
    weights = _minimise_logistic_loss(
        design_matrix[preferred] - design_matrix[rejected], l2_penalty
    )
    return Ranker(
        knots,
        centre,
        scale,
        weights,
        design_matrix @ weights,
        label_values == label_values.max(),
    )


def with_strength(docs: DataFrame, ranker: Ranker, text_col: str = "text") -> DataFrame:
    """Add each text's Bradley-Terry ``strength``. Null text is treated as empty."""
    return workers.with_computed_columns(
        docs,
        {"text": text_bytes(text_col)},
        partial(_strength_column, ranker),
        "strength double",
    )


def threshold_by_quantile(
    ranked: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Add a ``score`` from 0 to 1 that equals `ACCEPTANCE_THRESHOLD` at the cutoff, and an ``accepted`` flag.

    The cutoff is the ``reject_share`` quantile of ``strength``, computed from a histogram with bin width
    1/64. Rows in a bin are accepted or rejected together, and ties never increase the rejected fraction.
    The default quantile minimises misclassification cost on the ranker's training examples, at 0.7 per
    false negative and 0.3 per false positive. The fraction below the cutoff is reported as ``reject_share``.
    """
    strength = F.greatest(
        F.least("strength", F.lit(_STRENGTH_LIMIT)), F.lit(-_STRENGTH_LIMIT)
    )
    histogram = sorted(
        ranked.groupBy(F.floor(strength * _BINS_PER_UNIT).alias("bin"))
        .count()
        .collect()
    ) or [(0, 1)]
    bins, counts = np.array(histogram).T
    bin_edges = np.arange(bins[0], bins[-1] + 2)
    cdf = (
        np.append(0, np.cumsum(counts))[np.searchsorted(bins, bin_edges)] / counts.sum()
    )
    cutoffs = bin_edges / _BINS_PER_UNIT
    if reject_share is None:
        reject_share = cdf[_select_min_cost_threshold(cutoffs, ranker)]

    # All cutoffs between two non-empty bins give the same quantile; the midpoint has the widest margin.
    actual_share = cdf[cdf <= reject_share].max()
    cutoff = float(np.mean(cutoffs[cdf == actual_share])) - (
        1 if actual_share == 0 else 0
    )
    score = 1 / (
        1
        + F.exp(
            cutoff
            - strength
            - math.log(ACCEPTANCE_THRESHOLD / (1 - ACCEPTANCE_THRESHOLD))
        )
    )
    return ranked.withColumns(
        {
            "score": score,
            "accepted": score >= ACCEPTANCE_THRESHOLD,
            "reject_share": F.lit(float(actual_share)),
        }
    )


def _select_min_cost_threshold(cutoffs: np.ndarray, ranker: Ranker) -> int:
    if not len(ranker.example_strengths):
        return 0
    positives, negatives = (
        np.sort(ranker.example_strengths[ranker.example_is_good == is_good])
        for is_good in (True, False)
    )
    costs = (1 - ACCEPTANCE_THRESHOLD) * np.searchsorted(
        positives, cutoffs
    ) + ACCEPTANCE_THRESHOLD * (len(negatives) - np.searchsorted(negatives, cutoffs))
    best_indices = np.flatnonzero(costs <= costs.min() + 1e-9)
    return best_indices[len(best_indices) // 2]


def _sample_preference_pairs(
    labels: np.ndarray, num_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample uniformly from all index pairs whose first example has the higher label."""
    rng = np.random.default_rng(0)
    order = np.argsort(labels, kind="stable")
    num_lower = np.searchsorted(labels[order], labels)
    preferred = rng.choice(len(labels), num_pairs, p=num_lower / num_lower.sum())
    return preferred, order[rng.integers(num_lower[preferred])]


def _minimise_logistic_loss(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise the mean of ``log(1 + exp(-w . d))`` plus an L2 penalty using Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        misrank_prob = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = l2_penalty * weights - misrank_prob @ differences / len(differences)
        hessian = (
            (differences.T * (misrank_prob * (1 - misrank_prob)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _add_hinge_features(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Append a hinge term at each knot, since both high and low feature values can indicate poor quality."""
    return np.hstack([features, *(np.maximum(features - knot, 0) for knot in knots)])


def _build_design_matrix(
    features: np.ndarray, knots: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return np.clip(
        (_add_hinge_features(features, knots) - centre) / scale, -_CLIP, _CLIP
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return each text's byte, word and line ratios, along with length, repetition and entropy features."""
    words = split_words(texts)
    histograms = signals.byte_histograms(words)
    word_lengths = words.ends - words.starts
    byte_count = np.maximum(histograms.sum(axis=1), 1)
    word_count = np.maximum(words.counts, 1)
    byte_fractions = histograms / byte_count[:, None]
    _, occurrences = signals.count_window_occurrences(words, 1)
    word_stats = [
        signals.count_repeated_words(words),
        signals.segment_maxima(occurrences, words.offsets),
        *(
            segment_sums(values, words.offsets)
            for values in (
                1 / occurrences,
                word_lengths == 1,
                word_lengths <= 3,
                word_lengths > 12,
            )
        ),
    ]
    return np.column_stack(
        [
            *(
                signals.count_bytes(byte_fractions, byte_class)
                for byte_class in _BYTE_CLASSES
            ),
            *(count / word_count for count in word_stats),
            signals.count_duplicate_lines(words) / (histograms[:, ord("\n")] + 1),
            np.log1p(words.counts),
            np.log(byte_count / word_count),
            -(
                byte_fractions
                * np.log2(np.where(byte_fractions > 0, byte_fractions, 1))
            ).sum(axis=1),
        ]
    )


def _feature_column(rows: pa.RecordBatch) -> workers.Columns:
    features = extract_text_features(rows["text"])
    return {
        "features": workers.lists(
            features.ravel(), np.arange(len(rows) + 1) * features.shape[1]
        )
    }


def _strength_column(ranker: Ranker, rows: pa.RecordBatch) -> workers.Columns:
    return {"strength": ranker.strengths(extract_text_features(rows["text"]))}
