"""Test stored output and failure recovery for validated publishing and supplier code restatement. All data is synthetic."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kilowatch import cli
from kilowatch.jobs.publish import publish_validated_snapshot, get_validated_snapshot
from kilowatch.jobs.restate import CodedHistory
from kilowatch.operators import joins
from kilowatch.operators.conform import standardize
from kilowatch.session import with_settings
from kilowatch.sources.tables import SCHEMAS
from kilowatch.sources.versions import PartitionedTable, VersionedTable
from tests.compare import assert_same_rows, collect_rows

AS_OF = date(2024, 3, 31)
OPEN, ENDED = "12/31/9999", "3/31/2024"


def make_drop_lines(spark, drops: list[tuple[str, int, list[str | None]]]):
    """Build rate lines from (feed, day of January, end dates) tuples. Each line in a drop is a distinct tariff, with the feed name as supplier."""
    ids = count()
    rows = [
        {
            "line_id": next(ids),
            "feed": feed,
            "drop_date": date(2024, 1, day),
            "proveedor": feed,
            "consumo": f"{band}",
            "fin_tarifa": end_date,
        }
        for feed, day, end_dates in drops
        for band, end_date in enumerate(end_dates)
    ]
    return spark.createDataFrame(rows, SCHEMAS["rate_lines"])


def dictionary(spark, **codes: str):
    return spark.createDataFrame(list(codes.items()), SCHEMAS["supplier_aliases"])


def get_file_mtimes(folder: Path) -> dict[str, int]:
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_held_drops_are_quarantined_reported_and_not_used_as_baseline(spark, tmp_path):
    lines = make_drop_lines(
        spark,
        [
            ("bo", 1, [OPEN] * 8),
            ("bo", 2, [OPEN] * 3),
            ("bo", 3, [OPEN] * 3),
            ("gt", 1, [OPEN] * 4),
            ("gt", 2, [None] * 20),
            ("gt", 3, [ENDED, None]),
            ("hn", 1, [OPEN, None, "2030-01-01"]),
            ("sv", 1, [OPEN]),
        ],
    )
    report = publish_validated_snapshot(lines, dictionary(spark), str(tmp_path), AS_OF)
    assert_same_rows(
        report.select(
            "feed",
            F.day("drop_date"),
            "verdict",
            F.day("serving_date"),
            "published_lines",
            "expired_lines",
        ),
        [
            ("bo", 1, "accepted", 1, 8, 0),
            ("bo", 2, "short", 1, 0, 0),
            ("bo", 3, "short", 1, 0, 0),
            ("gt", 1, "accepted", 1, 0, 0),
            ("gt", 2, "dateless", 1, 0, 0),
            ("gt", 3, "accepted", 3, 2, 1),
            ("hn", 1, "dateless", None, 0, 0),
            ("sv", 1, "accepted", 1, 1, 0),
        ],
    )
    held_lines = lines.join(
        report.filter("verdict != 'accepted'"), ["feed", "drop_date"]
    ).select(*lines.columns, "verdict")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/held_lines"), collect_rows(held_lines)
    )
    statuses = spark.read.parquet(f"{tmp_path}/feed_statuses").select("feed", "status")
    assert dict(collect_rows(statuses)) == {
        "bo": "held",
        "gt": "out_of_date",
        "hn": "held",
        "sv": "up_to_date",
    }


def test_failed_run_leaves_published_snapshot_intact(spark, tmp_path):
    lines = make_drop_lines(spark, [("bo", 1, [OPEN] * 2), ("bo", 2, [OPEN] * 3)])
    aliases = dictionary(spark, bo="BO")
    publish_validated_snapshot(
        lines.filter("day(drop_date) = 1"), aliases, str(tmp_path), AS_OF
    )
    rows_before = collect_rows(get_validated_snapshot(spark, str(tmp_path)).latest())
    # Inject the failure into `pais`: for accepted lines, only the snapshot write reads that column.
    lines.write.parquet(f"{tmp_path}/lines")
    failing_lines = spark.read.parquet(f"{tmp_path}/lines").withColumn(
        "pais", F.when(F.col("line_id") == 4, F.raise_error("lost")).otherwise("x")
    )
    with pytest.raises(PySparkException, match="lost"):
        publish_validated_snapshot(failing_lines, aliases, str(tmp_path), AS_OF)
    assert_same_rows(get_validated_snapshot(spark, str(tmp_path)).latest(), rows_before)
    publish_validated_snapshot(lines, aliases, str(tmp_path), AS_OF)
    assert get_validated_snapshot(spark, str(tmp_path)).latest().count() == 3


def test_restate_rewrites_only_changed_partitions_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    lines = make_drop_lines(
        spark,
        [(feed, day, [OPEN]) for feed in ("bo", "gt", "hn", "sv") for day in (1, 2)],
    )
    old_aliases = dictionary(spark, bo="B", gt="G", sv="S")
    new_aliases = dictionary(spark, bo="B2", hn="H", sv="S")
    history = CodedHistory.create(lines, old_aliases, str(tmp_path))
    initial_mtimes = get_file_mtimes(tmp_path / "rows")

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "write", interrupt)
        history.restate(new_aliases)
    assert_same_rows(history.lines(), collect_rows(standardize(lines, old_aliases)))
    assert history.log().isEmpty()

    history = CodedHistory(spark, str(tmp_path))
    history.restate(new_aliases)
    assert_same_rows(history.lines(), collect_rows(standardize(lines, new_aliases)))
    changes = [
        (0, "B", "B2"),
        (1, "B", "B2"),
        (2, "G", "Unknown"),
        (3, "G", "Unknown"),
        (4, "Unknown", "H"),
        (5, "Unknown", "H"),
    ]
    assert_same_rows(history.log().select("line_id", "old_code", "new_code"), changes)
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path / "rows").items()
    assert [len(list(tmp_path.glob(f"rows/*/slot={slot}"))) for slot in (0, 1)] == [
        4,
        3,
    ]

    mtimes_after_restate = get_file_mtimes(tmp_path)
    history.restate(new_aliases)
    assert get_file_mtimes(tmp_path) == mtimes_after_restate
    with pytest.raises(FileExistsError):
        CodedHistory.create(lines, old_aliases, str(tmp_path))


def test_load_upserts_drops_and_ignores_uncommitted_update(
    spark, tmp_path, monkeypatch
):
    lines = make_drop_lines(
        spark,
        [
            ("bo", 1, [OPEN]),
            ("bo", 2, [OPEN] * 3),
            ("gt", 1, [OPEN]),
            (None, 1, [OPEN] * 2),
        ],
    )
    incoming = make_drop_lines(
        spark,
        [("bo", 2, [ENDED]), ("bo", 3, [OPEN]), ("hn", 3, [OPEN]), (None, 1, [ENDED])],
    )
    merged = lines.filter("feed IS NOT NULL AND day(drop_date) = 1").union(incoming)
    old_aliases = dictionary(spark, bo="B", gt="G")
    new_aliases = dictionary(spark, bo="B", gt="G2")
    history = CodedHistory.create(lines, old_aliases, str(tmp_path))

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "write", interrupt)
        history.restate(new_aliases)
    history.load(incoming, old_aliases)
    assert_same_rows(history.lines(), collect_rows(standardize(merged, old_aliases)))
    assert history.log().isEmpty()

    history.load(incoming, new_aliases)
    assert_same_rows(history.lines(), collect_rows(standardize(merged, new_aliases)))
    assert_same_rows(
        history.log().select("feed", "old_code", "new_code"), [("gt", "G", "G2")]
    )

    mtimes_after_load = get_file_mtimes(tmp_path)
    history.load(incoming.limit(0), new_aliases)
    assert get_file_mtimes(tmp_path) == mtimes_after_load


def test_partitions_are_bounded_in_size_and_not_rewritten_by_new_drops(spark, tmp_path):
    lines = make_drop_lines(spark, [("hn", 1, [OPEN] * 1000), ("bo", 1, [OPEN] * 50)])
    aliases = dictionary(spark, hn="H")
    history = CodedHistory.create(lines, aliases, str(tmp_path), part_lines=100)
    partition_sizes = [
        row["count"]
        for row in spark.read.parquet(f"{tmp_path}/rows")
        .groupBy("part")
        .count()
        .collect()
    ]
    assert len(partition_sizes) == 11 and max(partition_sizes) < 150
    history.load(
        make_drop_lines(spark, [("hn", 2, [OPEN]), ("bo", 2, [OPEN])]), aliases
    )
    assert history.lines().count() == 1052 and not list(tmp_path.glob("rows/*/slot=1"))


def test_aliases_above_broadcast_threshold_use_shuffled_hash_join(
    spark, tmp_path, monkeypatch, capsys
):
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100})
    lines = make_drop_lines(
        session,
        [("bo", 1, [OPEN] * 9), ("gt", 1, [OPEN]), ("", 1, [None]), (None, 1, [OPEN])],
    )
    lines = lines.union(lines.filter("feed = 'gt'"))
    old_aliases = dictionary(session, bo="B", gt="G", sv="S")
    new_aliases = dictionary(session, bo="B", gt="G2", sv="S")
    original_replace = PartitionedTable.replace
    monkeypatch.setattr(
        PartitionedTable,
        "replace",
        lambda table, df, *args: df.explain() or original_replace(table, df, *args),
    )

    history = CodedHistory.create(lines, old_aliases, str(tmp_path), part_lines=5)
    history.restate(new_aliases)
    plans = capsys.readouterr().out
    assert plans.count("ShuffledHashJoin") == 2 and "Sort" not in plans
    assert_same_rows(history.lines(), collect_rows(standardize(lines, new_aliases)))
    assert_same_rows(
        history.log().select("line_id", "old_code", "new_code"), [(9, "G", "G2")] * 2
    )


def test_table_too_large_to_hash_falls_back_to_sort_merge_join(
    hostile_spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "HASHED_BYTES", 100)
    hostile_spark.range(10_000).join(
        joins.hint_shuffle_hash_if_small(hostile_spark.range(5_000)), "id"
    ).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_publish_and_restate_run_from_cli(spark, tmp_path, capsys):
    lines_path, old_aliases_path, new_aliases_path, history_path = (
        str(tmp_path / name) for name in ("lines", "old", "new", "history")
    )
    make_drop_lines(spark, [("bo", 1, [OPEN]), ("bo", 2, [None])]).write.parquet(
        lines_path
    )
    dictionary(spark, bo="BEFORE").write.parquet(old_aliases_path)
    dictionary(spark, bo="AFTER").write.parquet(new_aliases_path)
    cli.main(
        [
            "publish",
            "--lines",
            lines_path,
            "--aliases",
            old_aliases_path,
            "--output",
            f"{tmp_path}/rates",
        ]
    )
    assert "held" in capsys.readouterr().out
    cli.main(
        [
            "restate",
            "--history",
            history_path,
            "--aliases",
            old_aliases_path,
            "--create-from",
            lines_path,
        ]
    )
    cli.main(["restate", "--history", history_path, "--aliases", new_aliases_path])
    assert "|1|BEFORE|AFTER|2|" in capsys.readouterr().out.replace(" ", "")
    make_drop_lines(spark, [("bo", 3, [OPEN])]).write.parquet(f"{tmp_path}/more")
    cli.main(
        [
            "restate",
            "--history",
            history_path,
            "--aliases",
            new_aliases_path,
            "--load",
            f"{tmp_path}/more",
        ]
    )
    assert CodedHistory(spark, history_path).lines().count() == 3
