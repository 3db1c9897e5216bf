"""Test conversation repair against an exhaustive search of edit sequences, using synthetic chat turns."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from kilowatch.llm import workers
from kilowatch.llm.conversations import repair_conversations
from kilowatch.llm.edit_paths import (
    START,
    EditCosts,
    find_min_cost_edits,
    compute_transition_weights,
    merge_transition_weights,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import CONFLICTING_COLUMNS
from tests.llm.dialogues import find_best_repair, expected_report, find_turn_faults

SCHEMA = "conv_id long, turn long, role string, text string"
CHEAP_INSERTS = EditCosts(rerole=2, delete=2, insert=1, truncated=1)
ROLES = (
    ["user"] * 5
    + ["assistant"] * 5
    + ["system", "system", "tool", "User", "ai", "", None]
)


def make_malformed_conversations(
    seed: int, num_conversations: int = 120
) -> list[tuple]:
    """Generate short conversations with every fault type, null and tied turn numbers, and duplicate rows."""
    rng, rows = random.Random(seed), []
    for conv_id in [None, *range(num_conversations)]:
        for turn in range(rng.randint(1, 11)):
            text = rng.choice(
                [
                    f"Line {turn}.",
                    f"Line {turn}?\n",
                    f"¡Línea {turn}!",
                    f"Line {turn}",
                    "Same.",
                    "Same.",
                    "",
                    " \t\x0b",
                    "\u00a0",
                    None,
                ]
            )
            rows += [
                (
                    conv_id,
                    rng.choice([turn] * 6 + [3 * turn, -turn, None]),
                    rng.choice(ROLES),
                    text,
                )
            ] * rng.choice([1] * 9 + [2])
    return rows + [
        (-1, None, "user", "x" * 300_000 + "."),
        (-1, None, "assistant", "Long."),
    ]


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        CHEAP_INSERTS,
        EditCosts(1, 1, 1, 0),
        EditCosts(0, 0, 1, 3),
        EditCosts(9, 9, 1, 0),
    ],
)
def test_finds_min_cost_repair_with_lexicographic_tie_break(costs):
    rng = random.Random(1)
    role_by_code = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "o": "tool",
        "x": "user",
    }
    for _ in range(300):
        turn_codes = "".join(rng.choices("uuuaaasoxUAS", k=rng.randint(0, 8)))
        turns = [
            (
                role_by_code[code.lower()],
                "" if code == "x" else f"{i}" + "." * code.islower(),
            )
            for i, code in enumerate(turn_codes)
        ]
        assert (
            find_min_cost_edits(turn_codes, costs)[START]
            == find_best_repair(turns, costs)[:2]
        )


@pytest.mark.parametrize(
    ("session", "piece_turns", "costs"),
    [
        ("spark", 1000, EditCosts()),
        ("spark", 3, EditCosts()),
        ("spark", 1, CHEAP_INSERTS),
        ("hostile_spark", 4, CHEAP_INSERTS),
    ],
)
def test_report_is_independent_of_chunk_size(request, session, piece_turns, costs):
    spark = request.getfixturevalue(session)
    rows = make_malformed_conversations(piece_turns)
    turns = spark.createDataFrame(rows, SCHEMA).select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in [*CONFLICTING_COLUMNS, "key", "piece", "rows", "cost"]
        ],
    )
    expected_ids = spark.createDataFrame(
        [(999,), (999,), (None,), (0,)], "conv_id long"
    )
    assert_same_rows(
        repair_conversations(turns, costs, piece_turns).report(expected_ids),
        expected_report(rows, costs, (999,)),
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), CHEAP_INSERTS, EditCosts(1, 1, 1, 0), EditCosts(0, 0, 1, 3)]
)
def test_merged_chunk_weights_match_full_sequence_weights(costs):
    rng = random.Random(2)
    for _ in range(200):
        chunks = [
            "".join(rng.choices("uuuaaasoxUAS", k=rng.randint(1, 4)))
            for _ in range(rng.randint(1, 5))
        ]
        assert merge_transition_weights(
            [compute_transition_weights(chunk, costs) for chunk in chunks]
        ) == compute_transition_weights("".join(chunks), costs)


def test_group_size_is_bounded_by_block_size(spark, monkeypatch):
    rows = make_malformed_conversations(5, 40)
    map_groups = workers.map_groups
    max_group_sizes = []

    def map_groups_spy(df, keys, *args):
        max_group_sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return map_groups(df, keys, *args)

    monkeypatch.setattr(workers, "map_groups", map_groups_spy)
    repairs = repair_conversations(
        spark.createDataFrame(rows, SCHEMA),
        CHEAP_INSERTS,
        piece_turns=1,
        block_pieces=3,
    )
    assert_same_rows(repairs.report(), expected_report(rows, CHEAP_INSERTS))
    assert max(max_group_sizes) == 3 and len(max_group_sizes) >= 5


def test_edits_map_input_turns_to_repaired_turns(spark):
    rows = make_malformed_conversations(6, 40)
    edits = repair_conversations(
        spark.createDataFrame(rows, SCHEMA), CHEAP_INSERTS, piece_turns=6
    ).edits()
    steps = edits.orderBy("conv_id", "piece", "step").collect()
    input_turns = [
        (step.conv_id, step.turn, step.role, step.text)
        for step in steps
        if step.edit != "I"
    ]
    assert_same_rows(
        input_turns,
        [(conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows],
    )
    for conv_steps in (
        list(group) for _, group in groupby(steps, lambda step: step.conv_id)
    ):
        turns = [(step.role, step.text) for step in conv_steps if step.edit != "I"]
        _, audit, repaired = find_best_repair(turns, CHEAP_INSERTS)
        assert "".join(step.edit for step in conv_steps) == audit
        assert [
            step.fault for step in conv_steps if step.edit != "I"
        ] == find_turn_faults(turns)
        assert (
            tuple(
                (step.new_role, step.text or "") for step in conv_steps if step.new_role
            )
            == repaired
        )


def test_repaired_turns_preserve_order(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello?"),
        (1, 2, "assistant", "Hi."),
        (1, 3, "assistant", "Hi."),
        (1, 5, "user", "And"),
    ]
    for costs, expected_tail in [
        (EditCosts(), []),
        (EditCosts(rerole=4, delete=20), [("user", "And"), ("assistant", "")]),
    ]:
        turns = repair_conversations(
            spark.createDataFrame(rows, SCHEMA), costs, piece_turns=2
        ).turns()
        repaired = collect_rows(turns.orderBy("piece", "place").select("role", "text"))
        assert repaired == [
            ("system", "Be brief."),
            ("user", "Hello?"),
            ("assistant", "Hi."),
            *expected_tail,
        ]


def test_long_and_heavily_duplicated_conversations_use_bounded_chunks(spark):
    num_turns = 30_000
    long_df = spark.range(num_turns).selectExpr(
        "1L AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0 OR id = 20001, 'user', 'assistant') AS role",
        "id || '.' AS text",
    )
    duplicates_df = spark.range(num_turns).selectExpr("2L", "0L", "'user'", "'Again.'")
    repairs = repair_conversations(long_df.union(duplicates_df), piece_turns=500)
    assert (
        repairs.whole.isEmpty()
        and repairs.cut.agg(F.max(F.length("audit"))).first()[0] <= 500
    )
    assert_same_rows(
        repairs.report().select("conv_id", "duplicate", "illegal", "cost", "audit"),
        [
            (1, 0, 2, 1, "K" * 20001 + "R" + "K" * (num_turns - 20002)),
            (2, num_turns - 1, num_turns - 1, 2 * num_turns, "D" * num_turns),
        ],
    )


def test_short_conversations_are_shuffled_once(spark, capsys):
    repair_conversations(
        spark.createDataFrame(make_malformed_conversations(0, 3), SCHEMA)
    ).report().explain()
    assert len(re.findall(r"\bExchange", capsys.readouterr().out)) == 1


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    repairs = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert (
        repairs.report().isEmpty()
        and repairs.turns().isEmpty()
        and repairs.edits().isEmpty()
    )
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
