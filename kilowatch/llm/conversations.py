"""Repair chat logs into an optional system turn followed by pairs of user and assistant turns.

Spark classifies each turn's fault and groups the turns into chunks, identified by the ``piece`` column.
Only one character per turn is sent to Python, where `edit_paths` chooses the edits; the texts are
shuffled once and stay in the JVM.

Long conversations are split into multiple chunks and repaired in parallel. Each chunk is first reduced
to its state transition weights, which determine its entry state in the optimal repair. If there are too
many chunks for one task, blocks of chunks are reduced recursively in the same way. The result is
therefore independent of how a conversation is split.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.llm import edit_paths, workers
from kilowatch.llm.edit_paths import EditCosts
from kilowatch.operators.joins import lookup, get_shuffle_partitions
from kilowatch.workspace import materialize, stage

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_CONTEXT_SCHEMA = "entry int, exit int, turn_before long, role_before string"
_DEFAULT_CONTEXT_EXPRS = (
    f"{edit_paths.START} AS entry",
    "int(NULL) AS exit",
    "bigint(NULL) AS turn_before",
    "string(NULL) AS role_before",
)


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations: single-chunk ones in ``whole``, and the chunks of longer ones, if any, in ``cut``.

    Each chunk has a ``conv_id``, a ``piece`` number that increases through the conversation, its part of
    the `COUNTS` and the ``audit``, the original turns in ``given``, and the repaired ``turns`` as an array
    of ``role`` and ``text`` structs.
    """

    whole: DataFrame
    cut: DataFrame | None

    def turns(self) -> DataFrame:
        """Return one row per repaired turn. Sort by ``piece`` and then ``place`` for conversation order."""
        exploded = self._pieces().select(
            "conv_id", "piece", F.posexplode("turns").alias("place", "turn")
        )
        return exploded.select("conv_id", "piece", "place", "turn.*")

    def edits(self) -> DataFrame:
        """Return the audit trail as one row per edit. Sort by ``piece`` and then ``step`` for conversation order.

        Each row has the ``edit``, the original ``turn``, ``role``, ``text`` and ``fault`` (all null for an
        insertion), and the ``new_role`` in the repaired conversation (null for a deletion).
        """
        edit = F.col("edit")
        audit_prefix = F.left("audit", F.col("step") + 1)

        def get_matching_turn(turns_col: str, excluded_edit: str) -> Column:
            return F.when(
                edit != excluded_edit,
                F.element_at(
                    turns_col, F.length(F.replace(audit_prefix, F.lit(excluded_edit)))
                ),
            )

        steps = self._pieces().select(
            "*", F.posexplode(F.split("audit", "")).alias("step", "edit")
        )
        turn_cols = get_matching_turn("given", "I").alias("was"), get_matching_turn(
            "turns", "D"
        ).role.alias("new_role")
        paired = steps.select("conv_id", "piece", "step", edit, *turn_cols)
        return paired.select(
            "conv_id",
            "piece",
            "step",
            edit,
            "was.turn",
            "was.role",
            "was.text",
            "was.fault",
            "new_role",
        )

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return the `COUNTS`, ``audit`` and ``repaired_sha256`` (over its ``role:text`` lines) for each ``conv_id``.

        A ``conv_id`` in ``expected`` with no turns gets zeros, an empty audit and the digest of the empty
        string. A digest cannot be computed in parallel, so each long conversation is streamed through one task.
        """
        transcript = F.array_join(
            F.transform("turns", lambda turn: F.concat_ws(":", turn.role, turn.text)),
            "\n",
        )
        report = self.whole.select(
            "conv_id",
            *COUNTS,
            "audit",
            F.sha2(transcript, 256).alias("repaired_sha256"),
        )
        if self.cut is not None:
            chunks = self.cut.select(
                "conv_id",
                "piece",
                *COUNTS,
                "audit",
                transcript.cast("binary").alias("text"),
            )
            sorted_chunks = chunks.repartition("conv_id").sortWithinPartitions(
                "conv_id", "piece"
            )
            report = report.unionByName(
                workers.map_batches(
                    sorted_chunks,
                    _merge_chunks,
                    ", ".join(map(" ".join, report.dtypes)),
                )
            )
        if expected is None:
            return report
        joined = (
            expected.select(_null_safe_join_key())
            .distinct()
            .join(
                report.select(_null_safe_join_key(), *report.columns[1:]), "key", "full"
            )
        )
        defaults = dict.fromkeys(COUNTS, 0) | {
            "audit": "",
            "repaired_sha256": hashlib.sha256().hexdigest(),
        }
        return joined.select("key.conv_id", *report.columns[1:]).fillna(defaults)

    def _pieces(self) -> DataFrame:
        return self.whole if self.cut is None else self.whole.unionByName(self.cut)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    piece_turns: int = 1000,
    block_pieces: int = 10_000,
) -> RepairResult:
    """Find the minimum-cost repair of each conversation, given rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. A null role or
    text is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are
    ignored. Roles are identified by their first letter. Each turn gets the first fault that applies:

    * ``blank``: it is empty or contains only ASCII whitespace. It must be deleted.
    * ``duplicate``: an earlier turn has the same role and text, as with a duplicate row. It must be deleted.
    * ``truncated``: it does not end in ``.``, ``!`` or ``?``. Keeping it incurs a penalty.

    ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between adjacent
    turns. The ``audit`` has one letter per edit: Keep, Rerole, Delete, or Insert an empty turn. Ties in
    cost go to the lexicographically smallest audit. No task aggregates more than ``piece_turns`` turns,
    or the weights of more than ``block_pieces`` chunks, into one group.
    """
    if piece_turns < 1 or block_pieces < 2:
        raise ValueError("A piece must hold at least one turn, and a block two pieces")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    normalized = turns.select(
        _null_safe_join_key(), F.col("turn").cast("long"), role, text
    )
    long_conv_keys = materialize(
        normalized.groupBy("key")
        .count()
        .filter(F.col("count") > piece_turns)
        .drop("count")
    )
    if long_conv_keys.isEmpty():
        return RepairResult(
            _repair_chunks(_group_short_conversations(normalized), costs), None
        )
    chunks = _with_context(
        _split_long_conversations(
            lookup(normalized, long_conv_keys, "key", "semi"), piece_turns
        ),
        costs,
        block_pieces,
    )
    return RepairResult(
        _repair_chunks(
            _group_short_conversations(
                lookup(normalized, long_conv_keys, "key", "anti")
            ),
            costs,
        ),
        _repair_chunks(chunks, costs),
    )


def _null_safe_join_key() -> Column:
    """Wrap ``conv_id`` in a struct so that null ids match in joins."""
    return F.struct("conv_id").alias("key")


def _turn_with_fault(is_duplicate: Column) -> Column:
    """Build a struct of a turn and its ``fault`` that sorts in conversation order."""
    text = F.col("text")
    last_char = F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    return F.struct(
        "turn", "role", text, is_duplicate.alias("repeats"), fault.alias("fault")
    ).alias("row")


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list("row")).alias("rows")


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    is_duplicate = (
        F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn"))
        > 1
    )
    classified = (
        turns.repartition("key")
        .withColumn("repeats", is_duplicate)
        .select("key", _turn_with_fault(F.col("repeats")))
    )
    return (
        classified.groupBy("key")
        .agg(_collect_sorted_turns())
        .selectExpr("*", "0L AS piece", *_DEFAULT_CONTEXT_EXPRS)
    )


def _split_long_conversations(turns: DataFrame, piece_turns: int) -> DataFrame:
    """Split long conversations into chunks of consecutive turns.

    To avoid skew, no step collects a whole conversation or all duplicates of a turn into one group.
    """
    content_key = F.struct("key", "role", F.sha2("text", 256).alias("digest")).alias(
        "content"
    )
    # Stage the rows so that every downstream step sees the same generated ids.
    numbered = stage(
        turns.select("*", content_key, F.monotonically_increasing_id().alias("row_no"))
    )
    first_occurrences = stage(
        numbered.groupBy("content").agg(
            F.min(F.struct("turn", "row_no"))["row_no"].alias("first")
        )
    )
    flagged = lookup(numbered, first_occurrences, "content").withColumn(
        "repeats", F.col("row_no") != F.col("first")
    )

    sort_cols = ["key", "turn", "role", "text", "row_no"]
    sorted_turns = flagged.repartitionByRange(
        get_shuffle_partitions(turns.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    chunk_id = F.expr(f"monotonically_increasing_id() DIV {piece_turns}").alias("piece")
    return stage(
        sorted_turns.select("key", chunk_id, _turn_with_fault(F.col("repeats")))
        .groupBy("key", "piece")
        .agg(_collect_sorted_turns())
    )


def _encode_turn_sequence() -> Column:
    def encode_turn(row: Column) -> Column:
        initial = F.left(row.role, F.lit(1))
        role = F.when(initial.isin("s", "u", "a"), initial).otherwise(
            edit_paths.OTHER_ROLE
        )
        return (
            F.when(row.fault.isNull(), role)
            .when(row.fault == "truncated", F.translate(role, "suao", "SUAO"))
            .otherwise(edit_paths.UNUSABLE)
        )

    return F.array_join(F.transform("rows", encode_turn), "")


def _with_context(chunks: DataFrame, costs: EditCosts, block_pieces: int) -> DataFrame:
    """Add each chunk's entry and exit states in the optimal repair, and the preceding turn's number and role."""
    last_turn = F.element_at("rows", -1)
    summaries = chunks.select(
        "key",
        "piece",
        _encode_turn_sequence().alias("text"),
        last_turn.turn.alias("turn"),
        F.left(last_turn.role, F.lit(1)).alias("role"),
    )
    chunk_weights = workers.with_computed_columns(
        summaries.repartition("piece"),
        {"text": F.col("text")},
        partial(_compute_chunk_weights, costs),
        "crossings array<long>",
    )
    return lookup(
        chunks,
        _compute_contexts(stage(chunk_weights.drop("text")), block_pieces),
        ["key", "piece"],
    )


def _compute_contexts(chunk_weights: DataFrame, block_pieces: int) -> DataFrame:
    """Derive each chunk's context from its block's, recursively treating blocks as chunks of the next level."""
    key_schema = (
        f"key {chunk_weights.schema['key'].dataType.simpleString()}, piece long"
    )
    if (
        chunk_weights.groupBy("key")
        .count()
        .filter(F.col("count") > block_pieces)
        .isEmpty()
    ):
        with_block_context = chunk_weights.selectExpr(
            "*", "0L AS block", *_DEFAULT_CONTEXT_EXPRS
        )
    else:
        with_block_id = chunk_weights.withColumn(
            "block", F.expr(f"piece DIV {block_pieces}")
        )
        block_weights = workers.map_groups(
            with_block_id,
            ["key", "block"],
            _compute_block_weights,
            f"{key_schema}, turn long, role string, crossings array<long>",
        )
        with_block_context = with_block_id.join(
            _compute_contexts(stage(block_weights), block_pieces).withColumnRenamed(
                "piece", "block"
            ),
            ["key", "block"],
        )
    return materialize(
        workers.map_groups(
            with_block_context,
            ["key", "block"],
            _propagate_block_context,
            f"{key_schema}, {_CONTEXT_SCHEMA}",
        )
    )


def _compute_chunk_weights(costs: EditCosts, chunks: pa.RecordBatch) -> workers.Columns:
    return {
        "crossings": [
            edit_paths.compute_transition_weights(sequence, costs)
            for sequence in chunks["text"].to_pylist()
        ]
    }


def _compute_block_weights(block: pa.Table) -> workers.Columns:
    chunks = block.sort_by("piece").to_pydict()
    last_chunk = {name: chunks[name][-1:] for name in ("key", "turn", "role")}
    return last_chunk | {
        "piece": chunks["block"][-1:],
        "crossings": [edit_paths.merge_transition_weights(chunks["crossings"])],
    }


def _propagate_block_context(block: pa.Table) -> workers.Columns:
    chunks = block.sort_by("piece").to_pydict()
    entry_states = edit_paths.find_entry_states(
        chunks["crossings"], chunks["entry"][0], chunks["exit"][0]
    )
    previous_turns = {
        f"{name}_before": [chunks[f"{name}_before"][0], *chunks[name][:-1]]
        for name in ("turn", "role")
    }
    return (
        chunks
        | {"entry": entry_states, "exit": [*entry_states[1:], chunks["exit"][0]]}
        | previous_turns
    )


def _repair_chunks(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    inputs = {
        "text": _encode_turn_sequence(),
        "entry": F.col("entry"),
        "exit": F.col("exit"),
    }
    schema = "cost long, audit string, edited array<struct<place int, role string>>"
    turn_numbers = F.array_distinct(
        F.array_compact(F.array_prepend("rows.turn", F.col("turn_before")))
    )

    def is_illegal_transition(row: Column, index: Column) -> Column:
        previous_role = F.when(index == 0, F.col("role_before")).otherwise(
            F.get("rows", index - 1).role
        )
        return ~F.concat(
            F.left(previous_role, F.lit(1)), F.left(row.role, F.lit(1))
        ).isin(*_VALID_ROLE_PAIRS)

    def count_faults(name: str) -> Column:
        return (
            F.size(F.filter("rows", lambda row: row.fault == name))
            .cast("long")
            .alias(name)
        )

    def build_repaired_turn(edit: Column) -> Column:
        source = F.get("rows", edit.place)
        return F.struct(
            F.coalesce(edit.role, source.role).alias("role"),
            F.coalesce(source.text, F.lit("")).alias("text"),
        )

    return workers.with_computed_columns(
        chunks, inputs, partial(_choose_edits, costs), schema
    ).select(
        "key.conv_id",
        "piece",
        F.coalesce(
            F.try_subtract(
                F.array_max(turn_numbers) - (F.size(turn_numbers) - 1),
                F.array_min(turn_numbers),
            ),
            F.lit(0),
        ).alias("gaps"),
        *map(count_faults, ("blank", "duplicate", "truncated")),
        F.size(F.filter("rows", is_illegal_transition)).cast("long").alias("illegal"),
        "cost",
        "audit",
        F.col("rows").alias("given"),
        F.transform("edited", build_repaired_turn).alias("turns"),
    )


def _choose_edits(costs: EditCosts, chunks: pa.RecordBatch) -> workers.Columns:
    repairs = map(partial(_repair_sequence, costs), *chunks.to_pydict().values())
    return dict(zip(("cost", "audit", "edited"), map(list, zip(*repairs))))


@lru_cache(maxsize=2**10)
def _repair_sequence(
    costs: EditCosts, sequence: str, entry: int, exit_state: int | None
) -> tuple[int, str, list]:
    cost, audit = edit_paths.find_min_cost_edits(
        sequence, costs, None if exit_state is None else [exit_state]
    )[entry]
    return cost, audit, edit_paths.apply_audit(sequence, audit, entry)


def _merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[workers.Columns]:
    rows = (
        row for batch in workers.slice_batches(batches) for row in batch.to_pylist()
    )
    for conv_id, chunks in groupby(rows, lambda row: row["conv_id"]):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNTS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for chunk in chunks:
            totals = {name: total + chunk[name] for name, total in totals.items()}
            audits.append(chunk["audit"])
            if chunk["text"]:
                digest.update(separator + chunk["text"])
                separator = b"\n"
        merged = {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield {name: [value] for name, value in merged.items()}
