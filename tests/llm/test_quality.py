"""Tests for the pairwise ranker's accuracy on held-out rows, using synthetic spam."""

import random

import numpy as np
import pytest

from kilowatch.llm import quality
from kilowatch.llm.quality import (
    ACCEPTANCE_THRESHOLD,
    fit_ranker,
    threshold_by_quantile,
    with_strength,
)
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return a corpus in which every fifth document is one of three kinds of spam."""
    rng = random.Random(0)
    spam_transforms = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(text.split()[:4] * 20),
    ]
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(1000)]
    return [
        (doc_id, text if doc_id % 5 else rng.choice(spam_transforms)(text))
        for doc_id, text in enumerate(texts)
    ] + make_edge_case_rows(rng)


@pytest.fixture(scope="module")
def ranked(spark, rows):
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(500)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (9100, 1),
        (123456, 0),
    ]
    docs_df = documents(spark, rows)
    ranker = fit_ranker(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_labelled=400
    )
    return with_strength(docs_df, ranker), ranker


def test_classifies_held_out_documents_accurately(ranked, rows):
    result = threshold_by_quantile(*ranked)
    scored_rows = result.collect()
    held_out_rows = [row for row in scored_rows if 500 <= (row.doc_id or 0) < 1000]
    assert sum(
        row.accepted == (row.doc_id % 5 > 0) for row in held_out_rows
    ) >= 0.99 * len(held_out_rows)
    assert len(scored_rows) == len(rows) and len(ranked[1].example_strengths) <= 400
    assert all(
        0 <= row.score <= 1 and row.accepted == (row.score >= ACCEPTANCE_THRESHOLD)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert_passed_through(result, "score")


@pytest.mark.parametrize("share", [0.0, 0.1, 0.6])
def test_rejects_requested_fraction_of_lowest_ranked_documents(ranked, share):
    scored_rows = (
        threshold_by_quantile(*ranked, reject_share=share).orderBy("strength").collect()
    )
    accepted_flags = [row.accepted for row in scored_rows]
    assert accepted_flags == sorted(accepted_flags) and accepted_flags.count(
        False
    ) / len(scored_rows) == pytest.approx(scored_rows[0].reject_share)
    assert share - 0.03 <= scored_rows[0].reject_share <= share


@pytest.mark.parametrize(
    "rows, labels",
    [([], []), ([(1, "a"), (2, None)], []), ([(1, "a"), (2, None)], [(1, 0), (2, 0)])],
)
def test_accepts_all_documents_without_training_pairs(spark, rows, labels):
    docs_df = documents(spark, rows)
    ranker = fit_ranker(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [
        row.accepted
        for row in threshold_by_quantile(
            with_strength(docs_df, ranker), ranker
        ).collect()
    ] == [True] * len(rows)


def test_weights_match_reference_gradient_descent():
    feature_diffs = np.random.default_rng(0).normal([1, 0, -0.5], 1, (500, 3))
    l2_penalty = 0.01
    weights = np.zeros(3)
    for _ in range(3000):
        weights -= l2_penalty * weights - (
            feature_diffs / (1 + np.exp(feature_diffs @ weights))[:, None]
        ).mean(axis=0)
    assert quality._minimise_logistic_loss(feature_diffs, l2_penalty) == pytest.approx(
        weights, abs=1e-6
    )
