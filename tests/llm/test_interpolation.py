"""Test deleted interpolation against an in-memory reference model."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilowatch.llm import counting
from kilowatch.llm.interpolation import score_by_deleted_interpolation
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    fold,
    make_edge_case_rows,
    generate_text,
    words_of,
)

TRAINING_FILTER = "doc_id % 4 != 0"


def trigrams(text: str | None) -> list[tuple]:
    tokens = [0, 0, *words_of(fold(text)), 1]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts) -> tuple[Counter, Counter]:
    ngrams = Counter(
        ngram[start:]
        for text in texts
        for ngram in trigrams(text)
        for start in range(3)
    )
    contexts = Counter()
    for ngram, count in ngrams.items():
        contexts[ngram[:-1]] += count
    return ngrams, contexts


class ReferenceModel:
    """Deleted-interpolation trigram model fitted on exact, unrounded held-out events."""

    def __init__(self, texts: list[str]):
        self.grams, self.contexts = count_ngrams(texts)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.grams)
        events = defaultdict(list)
        for text in texts:
            doc_counts = count_ngrams([text])
            for ngram in trigrams(text):
                bucket, probs = self.parts(ngram, *doc_counts)
                events[bucket].append(probs)
        self.weights = {
            bucket: self.fit(bucket, np.array(probs))
            for bucket, probs in events.items()
        }

    def parts(
        self, ngram: tuple, held_out_ngrams=Counter(), held_out_contexts=Counter()
    ) -> tuple[tuple, list[float]]:
        context_counts = [
            self.contexts[ngram[start:-1]] - held_out_contexts[ngram[start:-1]]
            for start in (2, 1, 0)
        ]
        estimates = [
            (self.grams[ngram[start:]] - held_out_ngrams[ngram[start:]]) / max(count, 1)
            for start, count in zip((2, 1, 0), context_counts)
        ]
        return tuple((count.bit_length() + 1) // 2 for count in context_counts[1:]), [
            1 / (self.vocabulary + 1),
            *estimates,
        ]

    @staticmethod
    def fit(bucket: tuple, probs: np.ndarray) -> np.ndarray:
        active_mask = np.array([1, 1, *(level > 0 for level in bucket)], float)
        weights = active_mask / active_mask.sum()
        for _ in range(200):
            expected_counts = (probs * weights / (probs @ weights)[:, None]).sum(
                axis=0
            ) + active_mask
            weights = expected_counts / expected_counts.sum()
        return weights

    def score(self, text: str | None) -> float:
        events = [self.parts(ngram) for ngram in trigrams(text)]
        return sum(
            math.log10(
                self.weights.get(bucket, self.fit(bucket, np.zeros((0, 4)))) @ probs
            )
            for bucket, probs in events
        )


def test_counts_are_exact_and_scores_approximate_reference(spark):
    rng = random.Random(0)
    phrases = [generate_text(rng, 4) for _ in range(40)]
    rows = [
        (
            i,
            " ".join(
                rng.choice([*phrases, generate_text(rng, 3).title()])
                for _ in range(rng.randint(0, 12))
            ),
        )
        for i in range(200)
    ]
    rows += make_edge_case_rows(rng)
    train_mask = [doc_id is not None and doc_id % 4 != 0 for doc_id, _ in rows]
    model = ReferenceModel(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train]
    )
    result = score_by_deleted_interpolation(
        documents(spark, rows), F.expr(TRAINING_FILTER)
    ).collect()

    train_tokens, expected = model.contexts[()], []
    for (doc_id, text), is_train in zip(rows, train_mask):
        counts = [model.grams[ngram[2:]] for ngram in trigrams(text)]
        base_score = sum(
            math.log10((count + 1) / (train_tokens + model.vocabulary + 1))
            for count in counts
        )
        expected.append(
            (
                doc_id,
                not is_train,
                len(counts),
                sum(map(bool, counts)),
                train_tokens,
                base_score,
            )
        )
    assert_same_rows(
        [row[:6] for row in result if row.doc_id != 9101],
        [row for row in expected if row[0] != 9101],
    )
    assert len(result) == len(rows)

    held_out = [
        row
        for row in result
        if row.held_out and (row.doc_id or 0) < 200 and row.doc_id is not None
    ]
    assert [row.score for row in held_out] == pytest.approx(
        [model.score(rows[row.doc_id][1]) for row in held_out], rel=0.03
    )
    assert sum(row.score for row in held_out) > 0.6 * sum(
        row.base_score for row in held_out
    )


def test_fan_out_limit_does_not_change_scores_even_for_long_texts(spark, monkeypatch):
    rng = random.Random(1)
    docs = documents(
        spark,
        [(i, generate_text(rng, 40)) for i in range(100)]
        + [row for row in make_edge_case_rows(rng) if row[0] != 9101],
    )
    baseline = score_by_deleted_interpolation(
        docs, F.expr(TRAINING_FILTER), order=2
    ).collect()
    monkeypatch.setattr(counting, "_MOST_FAN_OUT", 2)
    assert_same_rows(
        score_by_deleted_interpolation(docs, F.expr(TRAINING_FILTER), order=2), baseline
    )
    assert max(row.n_tokens for row in baseline) == 60_001


def test_text_probabilities_sum_to_at_most_one(spark):
    training = [
        (1, "a b"),
        (3, "a"),
        (5, "b b a"),
        (7, ""),
        (9, "a b"),
        (11, "b " * 300_000),
    ]
    texts = [""]
    for _ in range(6):
        texts = [""] + [
            f"{word} {text}" for word in ("a", "b", "unknown") for text in texts
        ]
    result = score_by_deleted_interpolation(
        documents(spark, training + [(0, text) for text in texts]),
        F.expr(TRAINING_FILTER),
    )
    assert (
        0.2 < result.filter("held_out").agg(F.sum(F.pow(10.0, "score"))).first()[0] <= 1
    )


@pytest.mark.parametrize("rows", [[], [(0, "only held out"), (4, None)]])
def test_log_probability_is_zero_without_training_data(spark, rows):
    result = score_by_deleted_interpolation(
        documents(spark, rows), F.expr(TRAINING_FILTER), order=2
    )
    assert_same_rows(
        result.select("doc_id", "train_tokens", F.abs("score")),
        [(doc_id, 0, 0.0) for doc_id, _ in rows],
    )
