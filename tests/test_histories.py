"""Tests for incremental history loads, schema evolution, compaction and data skipping in checks. All rows are synthetic."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from kilowatch import cli
from kilowatch.jobs import check, compact
from kilowatch.jobs.backfill import FIXED_COLUMNS, backfill_history
from kilowatch.jobs.check import check_lines
from kilowatch.jobs.compact import ClusteredHistory
from kilowatch.operators import freshness
from kilowatch.operators.conform import standardize
from kilowatch.profile import STANDARD_END
from kilowatch.sources import catalog, sinks
from kilowatch.sources.tables import load_aliases
from tests.compare import assert_same_rows, collect_rows
from tests.sites import JUNE, MAY, drop, read_folder_contents

APRIL = date(2024, 4, 1)


def make_raw_lines(spark, num_rows: int, first_day: int = 0):
    """Generate rows over five drop dates: a third are open-ended duplicates, a ninth have a null end date, and the rest end in 2024."""
    end_date_expr = "CASE WHEN id % 3 = 0 THEN '12/31/9999' WHEN id % 9 > 1 THEN date_format(DATE '2024-01-01' + int(id % 365), 'M/d/yyyy') END"
    return spark.range(num_rows).selectExpr(
        "'hn' AS feed",
        f"DATE '2024-01-01' + {first_day} + int(IF(id % 3 = 0, 0, id % 5)) AS drop_date",
        *(
            f"'x' AS {name}"
            for name in (
                "fecha_de_reporte",
                "pais",
                "proveedor",
                "inicio_tarifa",
                "day",
                "lot",
                "`a.b`",
            )
        ),
        f"{end_date_expr} AS fin_tarifa",
    )


def test_backfill_updates_catalog_partitions_schema_and_stats_without_rewriting_files(
    site,
):
    spark = site.spark
    table = site.settings.table
    history_dir = f"{site.output}/history"

    def run_backfill(since: date, until: date, table_name: str | None = table) -> None:
        backfill_history(
            spark,
            str(site.landing),
            site.output,
            since,
            until,
            site.settings,
            table_name,
        )

    special_char_column = "a.b `c` ${env:HOME} it's"
    site.land(
        {
            "hn_20240401.csv": drop("6/1/2024", "6/2/2024"),
            "sv_20240401.csv": drop(unused="x"),
            "hn_20240501.csv": drop(
                "7/1/2024",
                Moneda="HNL",
                FEED="a",
                feed_="b",
                sply_nm="c",
                path="d",
                **{special_char_column: "e"},
            ),
            "hn_20240630.csv": drop("8/1/2024", zona="norte"),
        }
    )
    run_backfill(APRIL, APRIL)
    april_files = read_folder_contents(f"{history_dir}/drop_date={APRIL}")
    assert (
        catalog.list_partition_values(spark, table),
        catalog.get_catalog_row_count(spark, table),
    ) == (["2024-04-01"], 2)
    assert set(spark.table(table).columns) == set(FIXED_COLUMNS)

    run_backfill(MAY, MAY, table_name=None)
    for _ in range(2):
        run_backfill(JUNE, JUNE)
        assert (
            catalog.list_partition_values(spark, table),
            catalog.get_catalog_row_count(spark, table),
        ) == (["2024-04-01", "2024-05-01", "2024-06-30"], 4)
    assert set(spark.table(table).columns) - set(FIXED_COLUMNS) == {
        "moneda",
        "feed__",
        "feed_",
        "sply_nm_",
        "path",
        special_char_column.lower(),
        "zona",
    }
    assert_same_rows(
        spark.sql(
            f"SELECT drop_date, moneda, feed__, feed_, sply_nm_, path, zona FROM {table}"
        ),
        [
            *[(APRIL, *[None] * 6)] * 2,
            (MAY, "HNL", "a", "b", "c", "d", None),
            (JUNE, *[None] * 5, "norte"),
        ],
    )
    assert read_folder_contents(f"{history_dir}/drop_date={APRIL}") == april_files
    details = collect_rows(
        spark.sql(
            f"DESCRIBE EXTENDED {table} PARTITION (drop_date = '{APRIL}')"
        ).select("col_name", "data_type")
    )
    assert dict(details)["Partition Statistics"].endswith("2 rows")


def test_register_table_discovers_partitions(site):
    spark, table = site.spark, site.settings.table
    spark.sql(
        "SELECT 1 AS a, 'x y' AS feed, DATE '2024-04-01' AS day"
    ).write.partitionBy("day", "feed").parquet(site.output)
    assert catalog.register_table(spark, table, site.output).count() == 1
    for day, column in [(MAY, "a"), (JUNE, "b")]:
        spark.sql(f"SELECT 2 AS {column}").write.parquet(
            f"{site.output}/day={day}/feed=z"
        )
        catalog.register_table(spark, table, site.output)
        assert (
            spark.sql(f"SHOW PARTITIONS {table}").collect()[-1].partition
            == f"day={day}/feed=z"
        )
    assert_same_rows(
        spark.table(table),
        [(1, None, APRIL, "x y"), (2, None, MAY, "z"), (None, 2, JUNE, "z")],
    )


def test_check_lines_scans_input_once(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    rates_df = standardize(make_raw_lines(spark, 9000).drop("a.b"), load_aliases(spark))
    verdict_df = check_lines(
        rates_df.mapInArrow(count_rows, rates_df.schema), str(tmp_path), JUNE, "run"
    )
    expected_df = freshness.verdict(rates_df, STANDARD_END, JUNE)
    assert_same_rows(
        verdict_df.select(*expected_df.columns, "result_count"),
        [(*expected_df.first(), 1000)],
    )
    assert (
        sinks.read_csv(spark, f"{tmp_path}/exports/run_id=run", rates_df.schema).count()
        == expected_df.first().expired_count
    )
    assert rows_scanned.value == 9000


def test_check_days_checks_multiple_dates_in_one_scan(site, monkeypatch):
    spark = site.spark
    table = site.settings.table
    rows_scanned = site.spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    end_dates_df = spark.range(300).selectExpr(
        f"IF(id % 3 = 0, NULL, DATE '2024-05-02' + int(id % 3 DIV 2)) AS {STANDARD_END}"
    )
    sinks.write_snapshot(end_dates_df, f"{site.output}/standardized")
    rates_df = catalog.register_table(spark, table, f"{site.output}/standardized")
    monkeypatch.setattr(
        check, "scan_table", lambda *_: rates_df.mapInArrow(count_rows, rates_df.schema)
    )
    as_of_dates = [date(2024, 5, day) for day in (3, 1, 2, 2)]
    verdicts_df = check.check_days(
        spark, table, site.output, as_of_dates, "late"
    ).select(
        F.day("as_of"), "status_code", "line_count", "expired_count", "undated_count"
    )
    assert_same_rows(
        verdicts_df,
        [(1, 204, 300, 0, 100), (2, 200, 300, 100, 100), (3, 200, 300, 200, 100)],
    )
    assert (
        rows_scanned.value == 300
        and sinks.read_csv(
            spark, f"{site.output}/exports/run_id=late-2024-05-02", rates_df.schema
        ).count()
        == 100
    )

    cli.main(
        [
            "check",
            "--table",
            table,
            "--output",
            site.output,
            "--run-id",
            "again",
            "--since",
            "2024-05-01",
            "--as-of",
            "2024-05-02",
        ]
    )
    result_counts = {
        run_id: len(alert["results"]) for run_id, alert in site.alerts().items()
    }
    assert result_counts == {
        "late-2024-05-02": 100,
        "late-2024-05-03": 200,
        "again-2024-05-02": 100,
    }
    with pytest.raises(ValueError, match="no day"):
        check.check_days(spark, table, site.output, [])


def count_scanned_rows(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_end_date_filter_skips_most_rows_of_published_snapshot(site):
    site.land(
        {"hn_20240501.csv": drop(*(f"1/1/{2024 + i % 100}" for i in range(20_000)))}
    ).run().execute()
    assert (
        200
        <= count_scanned_rows(
            freshness.filter_expired(
                site.spark.table(site.settings.table), STANDARD_END, JUNE
            )
        )
        <= 1000
    )


def test_check_table_uses_data_skipping_and_reports_total_row_count(
    site, monkeypatch, capsys
):
    spark = site.spark
    table = site.settings.table
    scanned_row_counts = []
    site.land(
        {
            "hn_20240501.csv": drop(
                *(f"1/1/{2024 + i % 100}" for i in range(30_000)), "", "soon"
            )
        }
    ).run().execute()
    original_stage = check.stage
    monkeypatch.setattr(
        check,
        "stage",
        lambda df: scanned_row_counts.append(count_scanned_rows(df))
        or original_stage(df),
    )

    verdict_df = check.check_table(spark, table, site.output, JUNE)
    assert_same_rows(
        verdict_df.select("line_count", "expired_count", "undated_count"),
        [(30_002, 300, 2)],
    )
    assert len(scanned_row_counts) == 1 and scanned_row_counts[0] <= 2000
    catalog.count_rows_from_footers(spark, table).explain("formatted")
    assert "PushedAggregation: [COUNT(*)]" in capsys.readouterr().out
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_check_table_counts_match_spark_for_all_table_types(site):
    spark = site.spark
    table = site.settings.table
    table_dir = f"{site.output}/año 100%"
    rates_df = standardize(make_raw_lines(spark, 90).drop("a.b"), load_aliases(spark))
    rates_df.write.parquet(table_dir)
    catalog.register_table(spark, table, table_dir)
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    rates_df.write.mode("append").parquet(table_dir, compression="gzip")
    spark.sql(
        f"CREATE VIEW {table}_view AS SELECT * FROM {table} WHERE day(drop_date) = 1"
    )
    spark.sql(
        f"CREATE TABLE {table}_some USING parquet OPTIONS (pathGlobFilter '*.gz.parquet') LOCATION '{table_dir}'"
    )
    rates_df.write.saveAsTable(f"{table}_orc", "orc")
    rates_df.write.saveAsTable(
        f"{table}_days", partitionBy="drop_date", path=f"{site.output}/days"
    )
    spark.sql(f"ALTER TABLE {table}_days DROP PARTITION (drop_date = '2024-01-02')")
    rates_df.createOrReplaceTempView("unstored_rates")

    for table_name in [
        "unstored_rates",
        *(table + suffix for suffix in ("", "_view", "_some", "_orc", "_days")),
    ]:
        verdict_df = check.check_table(spark, table_name, site.output, JUNE)
        expected_df = freshness.verdict(spark.table(table_name), STANDARD_END, JUNE)
        assert_same_rows(
            verdict_df.select(expected_df.columns), collect_rows(expected_df)
        )


def assert_even_and_ordered(lines_df) -> None:
    keys_by_file = defaultdict(list)
    for file_no, end_date in collect_rows(lines_df.select("file_no", STANDARD_END)):
        keys_by_file[file_no].append((end_date is None, end_date))
    row_counts = [len(sort_keys) for sort_keys in keys_by_file.values()]
    assert (
        sorted(keys_by_file) == list(range(1, len(keys_by_file) + 1))
        and len(keys_by_file) <= 16
    )
    assert all(
        max(keys_by_file[file_no]) <= min(keys_by_file[file_no + 1])
        for file_no in range(1, len(keys_by_file))
    )
    assert sum(row_counts) < 1000 or (
        len(keys_by_file) >= 8
        and 0.6
        < min(row_counts) * len(row_counts) / sum(row_counts)
        <= max(row_counts) * len(row_counts) / sum(row_counts)
        < 1.4
    )


def test_compacted_history_check_uses_data_skipping_and_reports_total_row_count(
    spark, tmp_path, monkeypatch
):
    history = ClusteredHistory(spark, f"{tmp_path}/history")
    aliases = load_aliases(spark)
    as_of = date(2024, 1, 20)
    history.load(make_raw_lines(spark, 18_000), aliases)
    assert history.check(str(tmp_path), as_of).first().lines_read == 18_000
    history.compact()
    assert_even_and_ordered(history.lines_with_files())

    assert (
        0
        < count_scanned_rows(
            freshness.filter_expired(history.lines(), STANDARD_END, as_of)
        )
        < 1800
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(compact.filesystem, "touch", lambda *_: 1 / 0)
        history.load(make_raw_lines(spark, 50, first_day=5), aliases)
    for _ in range(2):
        history.load(
            make_raw_lines(spark, 90, first_day=5).withColumn("moneda", F.lit("HNL")),
            aliases,
        )
    assert history.lines().filter("moneda = 'HNL' AND `a.b` = 'x'").count() == 90
    verdict_df = history.check(str(tmp_path), as_of)
    expected_df = freshness.verdict(history.lines(), STANDARD_END, as_of)
    assert_same_rows(verdict_df.select(expected_df.columns), collect_rows(expected_df))
    assert (
        verdict_df.first().line_count == 18_090 and verdict_df.first().lines_read < 1800
    )


def test_compaction_leaves_history_unchanged_on_failure_or_row_loss(
    spark, tmp_path, monkeypatch, capsys
):
    make_raw_lines(spark, 2000).write.parquet(f"{tmp_path}/lines")
    cli.main(
        ["history", "--history", f"{tmp_path}/history", "--load", f"{tmp_path}/lines"]
    )
    history = ClusteredHistory(spark, f"{tmp_path}/history")
    original_partitioner = compact.in_even_runs
    rows_before = collect_rows(history.lines())
    assert len(history.lines().inputFiles()) == 5

    for fault_predicate, expected_error in [
        ("assert_true(inv_pbl_rt_end IS NOT NULL, 'stopped') IS NULL", "stopped"),
        ("day(drop_date) > 1", "instead of 2000"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match=expected_error
        ):
            patch.setattr(
                compact,
                "in_even_runs",
                lambda *args: (
                    original_partitioner(*args)[0].filter(fault_predicate),
                    2000,
                ),
            )
            history.compact()
        assert_same_rows(history.lines(), rows_before)
        assert history.files().isEmpty()

    cli.main(
        [
            "history",
            "--history",
            history.folder,
            "--compact",
            "--lines-per-file",
            "100",
            "--check",
            f"{tmp_path}/output",
        ]
    )
    assert "OUT OF DATE" in capsys.readouterr().out and history.files().count() == 20
    assert_same_rows(history.lines(), rows_before)


def test_incremental_compaction_adds_tiers_without_rewriting_existing_files(
    spark, tmp_path, monkeypatch
):
    history = ClusteredHistory(spark, f"{tmp_path}/history")
    aliases = load_aliases(spark)
    as_of = date(2024, 1, 20)
    history.load(make_raw_lines(spark, 3000), aliases)
    history.compact()
    history.load(
        make_raw_lines(spark, 2000, first_day=5).withColumn("moneda", F.lit("HNL")),
        aliases,
    )
    rows_before = collect_rows(history.lines())
    files_before = read_folder_contents(history.folder)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(compact.filesystem, "touch", lambda *_: 1 / 0)
        history.compact_loads()
    assert_same_rows(history.lines(), rows_before)
    for _ in range(2):
        cli.main(["history", "--history", history.folder, "--compact-loads"])
        assert_same_rows(history.lines(), rows_before)
    assert files_before.items() <= read_folder_contents(history.folder).items()

    history.load(
        make_raw_lines(spark, 1500, first_day=10).union(make_raw_lines(spark, 3000)),
        aliases,
    )
    index_df = history.compact_loads()
    tiers_df = index_df.groupBy("tier").agg(
        F.sum("line_count"), F.min("file_no"), F.max("file_no")
    )
    assert_same_rows(tiers_df, [(0, 3000, 1, 12), (1, 2000, 13, 24), (2, 1500, 25, 36)])
    verdict_df = history.check(str(tmp_path), as_of)
    expected_df = freshness.verdict(history.lines(), STANDARD_END, as_of)
    assert_same_rows(verdict_df.select(expected_df.columns), collect_rows(expected_df))
    assert verdict_df.first().lines_read < 800

    assert_same_rows(
        history.compact().groupBy("tier").agg(F.sum("line_count")), [(0, 6500)]
    )
    assert_even_and_ordered(history.lines_with_files())
