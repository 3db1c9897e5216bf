"""Tests that raking meets its target marginals and that sampling follows the fitted probabilities."""

import random
from collections import Counter

import pytest

from kilowatch.llm.mixing import RakingSettings, ConditionalTarget, mix_to_targets
from kilowatch.llm.topics import ClusteringConfig, with_tokens_and_topic
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    generate_text,
)

EXTRA_COLUMNS_DDL = ", source string, lang string, topic int, n_tokens long"


def sum_tokens_by(rows, group_col: str, weight_col: str = "probability") -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[group_col]] += max(row.n_tokens or 0, 0) * row[weight_col]
    return totals


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed data: one source has half the rows, and language is correlated with source."""
    rng, records = random.Random(0), []
    for doc_id in range(12_000):
        source = rng.choice(["web", "web", "books", None])
        lang = rng.choice(
            ["en", "en", "de", "fr"] if source == "web" else ["en", "de", ""]
        )
        records.append(
            (doc_id, None, source, lang, rng.randrange(3), rng.randint(1, 99))
        )
    return (
        records
        + [records[0]] * 2
        + [(None, None, "web", "en", 0, None), (-1, "", "books", "de", 1, -7)]
    )


def test_meets_all_three_target_marginals(spark, rows):
    targets = {
        "source": {"web": 2, "books": 1, None: 1},
        "lang": 0.5,
        "topic": {0: 1, 1: 3, 2: 0},
    }
    result = mix_to_targets(documents(spark, rows, EXTRA_COLUMNS_DDL), targets, 0.2)
    mixed_rows = result.collect()
    token_budget = 0.2 * sum(max(row[-1] or 0, 0) for row in rows)
    sqrt_tokens_by_lang = {
        lang: sum(row[-1] for row in rows[:-2] if row[3] == lang) ** 0.5
        for lang in ("en", "de", "fr", "")
    }
    for column, shares in (targets | {"lang": sqrt_tokens_by_lang}).items():
        expected = {
            value: token_budget * share / sum(shares.values())
            for value, share in shares.items()
        }
        assert sum_tokens_by(mixed_rows, column) == pytest.approx(expected, rel=1e-3)
        assert sum_tokens_by(mixed_rows, column, "sampled") == pytest.approx(
            expected, rel=0.15
        )
    assert max(row.target_error for row in mixed_rows) < 1e-3
    assert (
        len(mixed_rows) == len(rows)
        and len({row.sampled for row in mixed_rows if row.doc_id == 0}) == 1
    )
    assert_passed_through(result)


def test_small_source_is_fully_sampled_and_remaining_budget_is_redistributed(spark):
    rows = [
        (doc_id, None, source, None, None, n_tokens)
        for doc_id, (source, n_tokens) in enumerate(
            [("a", 10), ("b", 190), ("c", 800), ("d", 0)]
        )
    ]
    result = mix_to_targets(
        documents(spark, rows, EXTRA_COLUMNS_DDL), {"source": 0.0}, 0.3
    ).filter("n_tokens > 0")
    assert dict(result.select("source", "probability").collect()) == pytest.approx(
        {"a": 1, "b": 145 / 190, "c": 145 / 800}, rel=1e-4
    )


def test_distributed_raking_matches_in_memory_raking(spark, rows):
    docs_df = documents(spark, rows[:300], EXTRA_COLUMNS_DDL)
    targets = {"source": 0.0, "lang": 0.5}
    results = [
        mix_to_targets(
            docs_df,
            targets,
            0.5,
            raking=RakingSettings(max_sweeps=2, local_cells=cell_limit),
        )
        for cell_limit in (0, 100)
    ]
    assert_same_rows(
        *(
            result.select("doc_id", "probability", "sampled").collect()
            for result in results
        )
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_to_targets(
            with_tokens_and_topic(documents(spark, [])), {"topic": 1.0}, 0.5
        ).collect()
        == []
    )


def test_probabilities_match_row_level_raking(spark, rows):
    rows, exponents = rows[:400], {2: 0.0, 3: 0.5, 4: 1.0}
    weights, token_budget = [0.2] * len(rows), 0.2 * sum(row[5] for row in rows)
    for _ in range(100):
        for col_idx, exponent in exponents.items():
            available_tokens, expected_tokens = Counter(), Counter()
            for row, weight in zip(rows, weights):
                available_tokens[row[col_idx]] += row[5]
                expected_tokens[row[col_idx]] += row[5] * weight
            scale = token_budget / sum(
                n_tokens**exponent for n_tokens in available_tokens.values()
            )
            weights = [
                weight
                * scale
                * available_tokens[row[col_idx]] ** exponent
                / expected_tokens[row[col_idx]]
                for row, weight in zip(rows, weights)
            ]
    result = mix_to_targets(
        documents(spark, rows, EXTRA_COLUMNS_DDL),
        dict(zip(("source", "lang", "topic"), exponents.values())),
        0.2,
    )
    assert [
        row.probability for row in result.orderBy("doc_id").collect()
    ] == pytest.approx(weights, rel=1e-4)


def test_balances_topics_within_each_language(spark):
    strata = [
        ("en", 0, 800),
        ("en", 1, 400),
        ("en", None, 20),
        ("de", 0, 500),
        ("de", 1, 0),
    ]
    rows = [(doc_id, None, None, *stratum) for doc_id, stratum in enumerate(strata)]
    result = (
        mix_to_targets(
            documents(spark, rows, EXTRA_COLUMNS_DDL),
            {"topic": ConditionalTarget("lang", 0.0), "lang": 0.0},
            0.5,
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens * row.probability for row in result] == pytest.approx(
        [205, 205, 20, 430, 0]
    )


def test_missed_targets_are_reported(spark, caplog):
    rows = [(1, None, "web", "en", 0, 100), (2, None, "books", "de", 0, 100)]
    result = mix_to_targets(
        documents(spark, rows, EXTRA_COLUMNS_DDL),
        {"source": {"web": 9, "books": 1}, "lang": {"en": 1, "de": 9}},
        0.5,
    )
    assert dict(result.select("source", "target_error").collect()) == pytest.approx(
        {"web": 8 / 9, "books": 8}
    )
    assert [
        record.args[0] for record in caplog.records if "missed" in record.message
    ] == ["source"]


def test_clustering_recovers_synthetic_topics_across_languages(spark):
    rng = random.Random(0)

    def generate_topic_text(true_topic: int, lang: str) -> str:
        words = [lang + word for word in generate_text(rng, 80).split()] + [
            f"name{true_topic}x{rng.randrange(30)}" for _ in range(15)
        ]
        return " ".join(rng.sample(words, len(words)))

    rows = [
        (doc_id, generate_topic_text(doc_id % 5, lang), lang)
        for doc_id, lang in enumerate(rng.choices(["en", "en", "de"], k=600))
    ]
    rows += [(700, "Tariffs, tariffs and (the) weather", "en")] + [
        (*row, None) for row in make_edge_case_rows(rng)
    ]
    result = with_tokens_and_topic(
        documents(spark, rows, ", lang string"),
        ClusteringConfig(topics=5, seed_documents=150),
        lang_col="lang",
    )
    actual = {row.doc_id: (row.n_tokens, row.topic) for row in result.collect()}
    topic_pairs = {(doc_id % 5, actual[doc_id][1]) for doc_id in range(600)}
    assert len(topic_pairs) == len({topic for _, topic in topic_pairs}) == 5
    assert actual[700][0] == 5 and actual[9000] == actual[9002] == (0, None)
    assert_passed_through(result)
