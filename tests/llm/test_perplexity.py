"""Tests for the Kneser-Ney model against a reference implementation, and for the quality rules that use it."""

import math
import random
import string
from collections import Counter

import pytest

from kilowatch.llm.kneser_ney import assign_fold, train_kneser_ney
from kilowatch.llm.perplexity import apply_quality_rules
from kilowatch.llm.queries import read_table
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words_of


def extract_ngrams(text: bytes, order: int) -> list[bytes]:
    padded = b"\n" * (order - 1) + text + b"\n"
    return [padded[i : i + order] for i in range(len(text) + 1)]


def reference_perplexity(training_texts: list[bytes], text: bytes, order: int) -> float:
    counts_by_order = [
        Counter(
            ngram
            for training_text in training_texts
            for ngram in extract_ngrams(training_text, order)
        )
    ]
    while len(counts_by_order) < order:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))

    def estimate_discounts(ngram_counts: Counter) -> list[float]:
        n = Counter(ngram_counts.values())
        estimates = (
            [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if all(n[k] for k in (1, 2, 3, 4))
            else [0]
        )
        return [0, *estimates] if min(estimates) > 0 else [0, 0.5, 1, 1.5]

    levels = [
        (ngram_counts, estimate_discounts(ngram_counts))
        for ngram_counts in counts_by_order
    ]
    total_bits = 0
    for ngram in extract_ngrams(text, order):
        probability = 1 / 256
        for ngram_size, (ngram_counts, discounts) in enumerate(levels, 1):
            next_byte_counts = [
                ngram_counts[ngram[order - ngram_size : -1] + bytes([byte])]
                for byte in range(256)
            ]
            if any(next_byte_counts):
                observed_count = next_byte_counts[ngram[-1]]
                backoff_mass = sum(
                    discounts[min(count, 3)] for count in next_byte_counts
                )
                probability = (
                    observed_count
                    - discounts[min(observed_count, 3)]
                    + backoff_mass * probability
                ) / sum(next_byte_counts)
        total_bits -= math.log2(probability)
    return 2 ** (total_bits / (len(text) + 1))


@pytest.fixture(scope="module")
def training() -> list[bytes]:
    rng = random.Random(0)
    return [generate_text(rng, 25).encode() for _ in range(30)] + [b""]


def table(spark, texts: list[bytes]):
    return spark.createDataFrame(list(enumerate(texts)), "place long, text binary")


def compute_perplexities(spark, model, texts: list[bytes]) -> list[float]:
    return [
        row.perplexity
        for row in model.with_perplexity(table(spark, texts)).orderBy("place").collect()
    ]


def test_perplexity_matches_reference_regardless_of_broadcast_limit(spark, training):
    texts = [
        training[0],
        b"",
        b"kalo mi\xff unseen",
        generate_text(random.Random(9), 30).encode(),
    ]
    broadcast_scores, *other_scores = (
        compute_perplexities(
            spark,
            train_kneser_ney(table(spark, training), broadcast_ngrams=limit),
            texts,
        )
        for limit in (10**6, 40, 0)
    )
    assert broadcast_scores == pytest.approx(
        [reference_perplexity(training, text, 5) for text in texts], rel=1e-5
    )
    assert other_scores == [broadcast_scores, broadcast_scores]


def test_scoring_uses_out_of_fold_counts(hostile_spark, training):
    model = train_kneser_ney(
        table(hostile_spark, training), order=3, folds=3, broadcast_ngrams=40
    )
    expected = [
        reference_perplexity(
            [
                other
                for other in training
                if assign_fold(other, 3) != assign_fold(text, 3)
            ],
            text,
            3,
        )
        for text in training[:6]
    ]
    assert compute_perplexities(hostile_spark, model, training[:6]) == pytest.approx(
        expected, rel=1e-5
    )
    assert 0 < len(model.frequent.value.hashes) <= 40


def test_rejects_gibberish_and_keeps_high_quality_documents(spark, sample_dir):
    rng = random.Random(4)
    noise_texts = [
        " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(150)
        )
        for _ in range(20)
    ]
    noise_df = documents(
        spark,
        [
            (-1 - i, text, "en" if i else "unheard")
            for i, text in enumerate(noise_texts)
        ],
        ", lang string",
        clashing=False,
    )
    result = apply_quality_rules(
        read_table(spark, sample_dir, "documents")
        .select(noise_df.columns)
        .union(noise_df)
    )
    assert (
        result.filter("doc_id < 0 AND NOT kept AND perplexity > band_high").count()
        == 20
    )
    high_quality_df = result.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).filter("quality = 1 AND NOT base_failed")
    # On a corpus this small, a short high-quality document containing long hex keys can fall just outside the perplexity bounds.
    assert high_quality_df.filter("kept").count() >= 0.99 * high_quality_df.count()


def expected_rule_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 50 or 2 * n_repeated_words > len(words),
    )


def test_perplexity_bounds_are_computed_per_language(spark):
    rng = random.Random(1)

    def generate_numeric_text(n_words: int) -> str:
        return " ".join(str(rng.randrange(10**8)) for _ in range(n_words))

    rows = [(doc_id, generate_text(rng, 90), "prose") for doc_id in range(150)] + [
        (doc_id, generate_numeric_text(90), None) for doc_id in range(150, 300)
    ]
    rows += [
        (300, generate_numeric_text(90), "prose"),
        (301, generate_text(rng, 90), None),
        (302, generate_text(rng, 90).replace(" ", "### "), "prose"),
    ]
    rows += [
        (303, generate_text(rng, 90).replace(" ", "| "), "unheard"),
        (304, "a b c\n \n \na b c\n" * 20, "prose"),
    ]
    rows += [(*row, "prose") for row in make_edge_case_rows(rng)]
    result = apply_quality_rules(documents(spark, rows, ", lang string")).collect()
    assert_same_rows(
        [row[:7] for row in result],
        [(doc_id, *expected_rule_metrics(text)) for doc_id, text, _ in rows],
    )

    rows_by_id = {row.doc_id: row for row in result}
    assert all(rows_by_id[doc_id].kept for doc_id in range(300)) and not any(
        row.kept for row in result if row.base_failed
    )
    assert [rows_by_id[doc_id].kept for doc_id in range(300, 304)] == [False] * 4
    assert (
        rows_by_id[300].perplexity > rows_by_id[300].band_high
        and rows_by_id[301].perplexity < rows_by_id[301].band_low
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_byte_distribution_is_uniform_without_training_data(spark, rows):
    result = apply_quality_rules(documents(spark, rows, ", lang string"))
    assert_same_rows(result.select("kept", "perplexity"), [(False, 256.0)] * len(rows))
