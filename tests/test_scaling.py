"""Test that per-task work and shuffles stay small as the archive grows. All data is synthetic."""

import re
import tracemalloc
import uuid
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.jobs import upkeep
from kilowatch.jobs.compact import ClusteredHistory
from kilowatch.operators import history, joins, quality
from kilowatch.plans import history as history_plans
from kilowatch.plans import predictions, prices
from kilowatch.session import with_settings
from kilowatch.sources import sinks, stores, tables
from kilowatch.sources.tables import SCHEMAS
from tests.archives import write_archive
from tests.compare import assert_same_rows, collect_rows

FILE_COUNT = 61
TARIFF_COUNT = 120


def make_line(line_id: int, **overrides) -> dict:
    month = line_id % 6 + 1
    return (
        dict.fromkeys(re.findall(r"(\w+) \w+", SCHEMAS["rate_lines"]))
        | {
            "line_id": line_id,
            "feed": "bo",
            "drop_date": date(2023, month, 1),
            "arrived_at": datetime(2023, month, 2),
            "pais": "Bolivia",
            "proveedor": f"Luz {line_id % 7 // 5}",
            "categoria": f"R{line_id % 5}",
            "precio_kwh": f"0.{month // 2 + 1}",
            "inicio_tarifa": f"{month // 2 + 1}/1/2023",
            "fin_tarifa": f"{month // 2 + 1}/20/2023",
        }
        | overrides
    )


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("many-files")
    (folder / "rate_lines.parquet").mkdir()
    schema = pa.schema(
        [(name, pa.scalar(value or "").type) for name, value in make_line(1).items()]
    )
    for file_index in range(FILE_COUNT):
        pq.write_table(
            pa.Table.from_pylist(
                [make_line(3 * file_index + i) for i in range(3)], schema
            ),
            folder / f"rate_lines.parquet/{file_index}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def tariffs_dir(tmp_path_factory) -> str:
    """Write a single-supplier archive with `TARIFF_COUNT` tariffs of six lines each and one skewed tariff of 300 lines."""
    rows = []
    for i in range(6 * TARIFF_COUNT + 300):
        start, end = [
            ("6/1/2023", "7/20/2023"),
            ("9/1/2023", "12/31/2023"),
            ("2/1/2024", "3/31/2024"),
        ][i % 3]
        category = f"R{i // 6}" if i < 6 * TARIFF_COUNT else None
        rows.append(
            make_line(
                i,
                proveedor="Luz",
                categoria=category,
                precio_kwh=f"0.{i % 7 + 2}",
                inicio_tarifa=start,
                fin_tarifa=end,
            )
        )
    return write_archive(tmp_path_factory.mktemp("many-tariffs"), rate_lines=rows)


def get_shuffle_keys(df: DataFrame, capsys) -> list[list[str]]:
    df.explain()
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(
            r"Exchange hashpartitioning\((.*)\)", capsys.readouterr().out
        )
    ]


@pytest.mark.parametrize(
    "query",
    [
        history_plans.upsert_rate_master,
        history_plans.validity_gaps,
        prices.monthly_prices,
        history_plans.rates_in_force,
        predictions.forecast_energy_prices,
        prices.price_changes,
    ],
)
def test_task_count_scales_with_archive_size(spark, archive_dir, monkeypatch, query):
    monkeypatch.setattr(tables, "SPLIT_BYTES", 2**20, raising=False)
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = query(spark, archive_dir)
        result.collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [
        tracker.getStageInfo(stage)
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        FILE_COUNT in [stage.numTasks for stage in stages if stage]
        and result.sparkSession is spark
    )


def test_large_file_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "write_files", None)
    chunks = [
        (path, i, f"{path} {i},".encode() * (i % 4))
        for path in ("a.csv", "deep/b.csv")
        for i in range(40)
    ]
    stores.write_large_files(
        spark.createDataFrame(
            chunks[::-1], "path string, chunk long, content binary"
        ).repartition(5),
        str(tmp_path),
    )
    written = {
        str(file.relative_to(tmp_path)): file.read_bytes()
        for file in tmp_path.rglob("*")
        if file.is_file()
    }
    assert written == {
        path: b"".join(chunk[2] for chunk in chunks if chunk[0] == path)
        for path in ("a.csv", "deep/b.csv")
    }


def test_write_files_does_not_copy_contents_in_memory(spark, tmp_path, monkeypatch):
    chunks = spark.createDataFrame([], "path string, content binary")
    captured_funcs = []
    monkeypatch.setattr(
        type(chunks),
        "mapInArrow",
        lambda df, func, schema: captured_funcs.append(func) or df,
    )
    stores.write_files(chunks, str(tmp_path))
    batch = pa.record_batch(
        {"path": [f"{i}.csv" for i in range(16)], "content": [b"x" * 2**20] * 16}
    )
    tracemalloc.start()
    try:
        list(captured_funcs[0](iter([batch])))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        peak_bytes < batch.nbytes / 4 and (tmp_path / "15.csv").stat().st_size == 2**20
    )


def test_export_writes_one_file_per_feed_using_spark_partition_paths(spark, tmp_path):
    feeds = ["bo", "a b+c", "x/y:z=%41", "añ😀", "..", "q\"'#*?[]{}^\\\n", None, ""]
    lines = spark.createDataFrame(
        [
            make_line(6 * i, feed=feed, observaciones=' "a",\r\nb ')
            for i, feed in enumerate(feeds)
        ],
        SCHEMAS["rate_lines"],
    )
    sinks.write_csv(lines, str(tmp_path / "by-spark"), ["feed"])
    upkeep.export_feeds(lines.withColumn("feed", F.lit("earlier")), str(tmp_path))
    exported = (
        upkeep.export_feeds(lines, str(tmp_path))
        .select("feed", "observaciones")
        .collect()
    )
    assert {tuple(row) for row in exported} == {
        (feed or None, ' "a",\r\nb ') for feed in feeds
    }
    output_files = list((tmp_path / "feed_lists").glob("feed=*/*"))
    assert sorted(file.parent.name for file in output_files) == sorted(
        folder.name for folder in (tmp_path / "by-spark").glob("feed=*")
    )
    assert (tmp_path / "feed_lists/_SUCCESS").exists()


def test_compacted_file_is_splittable_by_row_group(spark, tmp_path):
    template_line = spark.createDataFrame([make_line(0)], SCHEMAS["rate_lines"]).drop(
        "line_id"
    )
    clustered_history = ClusteredHistory(spark, str(tmp_path))
    clustered_history.load(
        spark.range(250_000).toDF("line_id").crossJoin(F.broadcast(template_line)),
        spark.createDataFrame([], SCHEMAS["supplier_aliases"]),
    )
    [file] = clustered_history.compact(least_files=1).collect()
    assert pq.ParquetFile(next(tmp_path.rglob(file.file_name))).num_row_groups == 3


def make_dirty_supplier_data(
    spark, broadcast_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return lines with null, empty and unknown supplier names and a duplicate ID, and aliases with null and duplicate entries."""
    session = with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    )
    supplier_names = [
        None,
        "",
        "luz 1",
        "No code",
        "Twice",
        *(f"Luz {number}" for number in range(400)),
    ]
    aliases = [
        (None, "N"),
        ("No code", None),
        ("Twice", "A"),
        ("Twice", "B"),
        *((f"Luz {number}", "L") for number in range(300)),
    ]
    lines = [make_line(i, proveedor=name) for i, name in enumerate(supplier_names)] + [
        make_line(0, proveedor="Luz 1")
    ]
    return session.createDataFrame(
        lines, SCHEMAS["rate_lines"]
    ), session.createDataFrame(aliases, SCHEMAS["supplier_aliases"])


def test_validation_avoids_shuffle_when_aliases_exceed_broadcast_threshold(
    spark, capsys
):
    validated = quality.with_rule_violations(*make_dirty_supplier_data(spark, 1_000))
    assert get_shuffle_keys(validated, capsys) == []
    assert_same_rows(
        validated,
        collect_rows(
            quality.with_rule_violations(*make_dirty_supplier_data(spark, 10**7))
        ),
    )
    assert (
        validated.count() == 407
        and validated.filter(F.array_contains("reasons", "unknown_supplier")).count()
        == 104
    )


def test_validation_is_exact_with_high_bloom_filter_false_positive_rate(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 1)
    assert_same_rows(
        quality.with_rule_violations(*make_dirty_supplier_data(spark, -1)),
        collect_rows(
            quality.with_rule_violations(*make_dirty_supplier_data(spark, 10**7))
        ),
    )
