"""Tests for weighted MinHash deduplication against brute-force pairwise weighted Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from kilowatch.llm import near_duplicates
from kilowatch.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
    compute_weighted_minhash,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    fold,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def expected_clusters(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    tokenized_docs = [words_of(fold(text)) for _, text in rows]
    shingle_counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized_docs
    ]
    doc_frequency = Counter(shingle for counts in shingle_counts for shingle in counts)
    idf = {
        shingle: 1 + math.log(len(rows) / count) / math.log(len(rows))
        for shingle, count in doc_frequency.items()
    }
    total_weights = [
        sum(count * idf[shingle] for shingle, count in counts.items())
        for counts in shingle_counts
    ]

    def is_near_duplicate(a: int, b: int) -> bool:
        intersection = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle]) * idf[shingle]
            for shingle in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        return intersection >= 0.8 * (
            total_weights[a] + total_weights[b] - intersection
        )

    roots = find_connected_components(
        len(rows),
        [
            pair
            for pair in combinations(range(len(rows)), 2)
            if is_near_duplicate(*pair)
        ],
    )
    return [
        (row[0], rows[root][0], roots.count(root), row == rows[root])
        for row, root in zip(rows, roots)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return variants above and below the similarity threshold, a chain of small edits, and many variants of one page."""
    rng, texts = random.Random(3), []
    for _ in range(12):
        original = generate_text(rng, 200)
        texts += [
            original,
            original.upper().replace("Ñ", "ñ"),
            *(
                apply_random_edits(rng, original, n_edits)
                for n_edits in (1, 2, 3, 4, 5, 8)
            ),
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    page = generate_text(rng, 150)
    texts += [apply_random_edits(rng, page, rng.randint(1, 3)) for _ in range(90)] + [
        "too short",
        "Too  short",
        "too brief",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows(rng)


def test_clusters_match_brute_force_with_small_tile_size(
    hostile_spark, rows, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TILE_ROWS", 16)
    result = cluster_near_duplicates(documents(hostile_spark, rows))
    assert_same_rows(
        result.select("doc_id", "class_id", "class_size", "kept"),
        expected_clusters(rows),
    )
    assert_passed_through(result, "kept")


def test_keeps_one_row_per_cluster(spark, rows):
    docs_df = documents(spark, rows)
    result = drop_near_duplicates(docs_df)
    expected = [doc_id for doc_id, _, _, is_kept in expected_clusters(rows) if is_kept]
    assert Counter(row.doc_id for row in result.select("doc_id").collect()) == Counter(
        expected
    ) - Counter({9100: 2})
    assert result.columns == docs_df.columns


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    settings = MinHashSettings(bands=200, band_samples=10)
    keys = rng.integers(0, 2**64, 700, np.uint64)
    left_weights = rng.uniform(0.2, 9, 700).astype(np.float32)
    for noise_std in (0.1, 0.5, 2):
        right_weights = (left_weights * np.exp(rng.normal(0, noise_std, 700))).astype(
            np.float32
        )
        collision_rate = np.mean(
            compute_weighted_minhash(keys, left_weights, settings)
            == compute_weighted_minhash(keys, right_weights, settings)
        )
        assert collision_rate == pytest.approx(
            np.minimum(left_weights, right_weights).sum()
            / np.maximum(left_weights, right_weights).sum(),
            abs=0.035,
        )


@pytest.mark.parametrize("rows", [[], [(7, "a document that is all alone")]])
def test_handles_empty_and_single_row_input(spark, rows):
    result = cluster_near_duplicates(documents(spark, rows)).select(
        "class_id", "class_size", "kept"
    )
    assert_same_rows(result, [(7, 1, True)] * len(rows))


def test_other_columns_break_ties_for_duplicate_id_and_text(spark):
    rows = [
        (1, "the same text", source) for source in ("web", None, "books", "news")
    ] + [(2, "another text", "web")]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows, ", source string")).select(
            "doc_id", "source"
        ),
        [(1, "books"), (2, "web")],
    )
