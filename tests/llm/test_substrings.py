"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from kilowatch.llm import substrings
from kilowatch.llm.documents import select_keyed_texts
from kilowatch.llm.routing import Level
from kilowatch.llm.substrings import remove_repeated_passages
from kilowatch.llm.words import split_words
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def expected_substring_results(rows: list[tuple], window_size: int) -> list[tuple]:
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_indices = words_of(row[1]), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(ngram)
        results[row] = (
            row[0],
            len(words),
            len(removed_indices),
            [word for i, word in enumerate(words) if i not in removed_indices],
        )
    return [results[row] for row in rows]


def outcome(df) -> list[tuple]:
    return [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in df.collect()
    ]


@pytest.mark.parametrize(("window", "fan_out"), [(3, 100), (20, 100), (3, 3), (20, 2)])
def test_removes_exactly_the_words_in_previously_seen_windows(
    spark, monkeypatch, window, fan_out
):
    monkeypatch.setattr(substrings, "_MOST_FAN_OUT", fan_out)
    rng = random.Random(window)
    passages = [generate_text(rng, n_words) for n_words in (19, 20, 21, 55, 200)]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice([*passages, generate_text(rng, 30)])
                for _ in range(rng.randint(1, 4))
            ),
        )
        for doc_id in range(80)
    ]
    rows += [
        (80, "ha " * 500),
        (-5, passages[3].replace(" ", " \t ")),
        (81, passages[3].upper()),
    ]
    rows += make_edge_case_rows(rng) if window == 20 else []
    rng.shuffle(rows)
    result = remove_repeated_passages(documents(spark, rows), window)
    assert_same_rows(outcome(result), expected_substring_results(rows, window))
    assert_passed_through(result)


def test_boilerplate_hot_keys_are_spread_across_buckets(hostile_spark):
    rng = random.Random(1)
    boilerplate = generate_text(rng, 18)
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 3)} {boilerplate} {rng.choice(['so be it', 'and then', generate_text(rng, 4)])}",
        )
        for doc_id in range(600)
    ]
    docs_df = documents(hostile_spark, rows)
    assert len(
        substrings._plan_routing(select_keyed_texts(docs_df, "doc_id", "text"), 20).hot
    )
    assert_same_rows(
        outcome(remove_repeated_passages(docs_df)), expected_substring_results(rows, 20)
    )


def test_repartitioning_forwards_one_copy_of_passage_shared_by_all_batches():
    routing = substrings._RoutingPlan(
        20, Level.first(10**6, 1000), np.zeros(0, np.uint64)
    )
    text = generate_text(random.Random(2), 20).encode()
    map_outputs = [
        pa.table(
            substrings._partition_runs(
                routing,
                pa.record_batch({"id": [doc_id], "version": [7], "text": [text]}),
            )
        )
        for doc_id in range(200)
    ]
    blocks = pa.concat_tables(map_outputs).append_column("relay", [[0] * 200])
    repartitioned = pa.table(
        substrings._repartition_runs(
            replace(routing, level=routing.level.next()), blocks
        )
    )
    assert len(set(blocks["bucket"].to_pylist())) == 1 and len(repartitioned) > 150
    assert [
        (run["id"], run["text"])
        for run in substrings._unpack_distinct_runs(repartitioned).to_pylist()
    ] == [(0, text)] + [(doc_id, b"") for doc_id in range(1, 200)]


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    words = split_words(pa.array(["a b c a b d a b c"]))
    monkeypatch.setattr(
        substrings,
        "ngram_hashes",
        lambda hashes, size: np.zeros(len(hashes), np.uint64),
    )
    assert substrings._find_first_occurrences(words, words.windows(3), 3).tolist() == [
        0,
        1,
        2,
        3,
        4,
        5,
        0,
    ]


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\ny  a b c\tz\n"),
        (3, "p\nq a b c\n"),
        (4, " a b c "),
        (5, None),
    ]
    result = (
        remove_repeated_passages(documents(spark, rows), 3)
        .select("doc_id", "text", "removed_spans")
        .collect()
    )
    assert_same_rows(
        [(doc_id, text, list(map(tuple, spans))) for doc_id, text, spans in result],
        [
            (1, "a b c", []),
            (2, " x\n\ny  z\n", [(2, 5)]),
            (3, "p\nq", [(2, 5)]),
            (4, "", [(0, 3)]),
            (5, None, []),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
