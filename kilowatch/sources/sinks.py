"""Sinks for snapshots, CSV exports and the alert outbox. Each write overwrites its own previous output."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilowatch.functions.dates import ISO_FORMAT
from kilowatch.operators.joins import get_shuffle_partitions
from kilowatch.sources import stores
from kilowatch.sources.csv_files import to_record
from kilowatch.sources.filesystem import limit_listing_parallelism, touch

# Escape quotes by doubling them, as other tools expect, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": ISO_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Cap the file size, because a multiline CSV file is not splittable and is read by a single task.
_LINES_PER_CSV = 1_000_000
_LINES_PER_PAGE = 1_000
# Writer options for data rows. A default Parquet row group can hold millions of them and cannot be split across tasks.
SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.row.count.limit": 100_000}
# Characters that Spark percent-encodes in partition directory names.
_ESCAPED_CHAR_CODES = [*range(1, 32), *b"\"#%'*/:=?\\\x7f{[]^"]


def range_partition(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Repartition by range for a partitioned write, so small output partitions get one task and large ones many."""
    return df.repartitionByRange(get_shuffle_partitions(df.sparkSession), *sort_columns)


def write_snapshot(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_ordered(df: DataFrame, folder: str, sort_column: str) -> DataFrame:
    """Write like `write_snapshot`, sorting each file by ``sort_column`` and using small pages. Does not shuffle.

    Parquet stores min/max statistics per page, so a filter on that column skips most non-matching rows.
    """
    writer = df.sortWithinPartitions(F.asc_nulls_last(sort_column)).write.mode(
        "overwrite"
    )
    writer.option("parquet.page.row.count.limit", _LINES_PER_PAGE).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files."""
    return spark.read.parquet(folder)


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a folder with CSV files that each have a header and round-trip through `read_csv`."""
    options = {
        **_CSV_OPTIONS,
        "maxRecordsPerFile": _LINES_PER_CSV,
        "partitionOverwriteMode": "static",
    }
    df.write.mode("overwrite").options(**options).partitionBy(*partition_by).csv(folder)


def write_csv_folders(
    df: DataFrame, folder: str, partition_column: str, sort_column: str
) -> None:
    """Write like `write_csv`, partitioned by ``partition_column`` and optimized for many small partitions.

    Expects string and integer columns whose names need no quoting.

    For small files, Spark's writer spends far longer on permissions, checksums and renames than on the data, and a
    single process performs all renames. Executors therefore write each file directly to its final path when they
    can access the folder. Each file is written atomically, and ``_SUCCESS`` is created once all are complete.
    """
    spark = df.sparkSession
    partitioned_df = range_partition(df, partition_column, sort_column)
    if not stores.create_store(spark, folder).is_reachable:
        write_csv(partitioned_df, folder, [partition_column])
        return
    no_marker_options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    df.limit(0).write.mode("overwrite").options(**no_marker_options).partitionBy(
        partition_column
    ).csv(folder)
    data_columns = [name for name in df.columns if name != partition_column]
    path = F.format_string(
        "%s/part-%015d.csv",
        _partition_dir_name(partition_column),
        F.expr(f"monotonically_increasing_id() DIV {_LINES_PER_CSV}"),
    )
    record = to_record(
        F.array(*(F.col(name).cast("string") for name in data_columns))
    ).cast("binary")
    # Null and empty partition values map to the same directory and are adjacent in this sort order.
    records = partitioned_df.sortWithinPartitions(partition_column, sort_column).select(
        path.alias("path"), record.alias("content")
    )
    stores.write_files(records, folder, f"{','.join(data_columns)}\n".encode())
    touch(spark, f"{folder}/_SUCCESS")


def _partition_dir_name(partition_column: str) -> Column:
    def escape_char(character: Column) -> Column:
        return F.when(
            F.ascii(character).isin(_ESCAPED_CHAR_CODES),
            F.format_string("%%%02X", F.ascii(character)),
        ).otherwise(character)

    value = F.col(partition_column).cast("string")
    escaped_value = F.when(value.rlike(r"^[\w.-]+\z"), value).when(
        value != "", F.array_join(F.transform(F.split(value, ""), escape_char), "")
    )
    return F.concat(
        F.lit(f"{partition_column}="),
        F.coalesce(escaped_value, F.lit("__HIVE_DEFAULT_PARTITION__")),
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`. Empty strings are read as null."""
    with limit_listing_parallelism(spark):
        return (
            spark.read.schema(schema)
            .options(**_CSV_OPTIONS, multiLine=True)
            .csv(folder)
        )


def get_run_folder(root: str, run_id: str) -> str:
    """Return a run's folder, which is also a ``run_id`` partition of the table at ``root``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", run_id):
        raise ValueError(
            f"A run id is made of letters, digits, '.', '_' and '-', unlike {run_id!r}"
        )
    return f"{root}/run_id={run_id}"


def export_result(df: DataFrame, root: str, run_id: str) -> str:
    """Export a run's full result as CSV and return its folder. Other runs' results are left unchanged."""
    folder = get_run_folder(root, run_id)
    write_csv(df, folder)
    return folder


def write_alerts(alerts: DataFrame, outbox: str, run_id: str) -> DataFrame:
    """Overwrite this run's outbox partition with the alerts that have status code 200."""
    return write_snapshot(
        alerts.filter(F.col("status_code") == 200), get_run_folder(outbox, run_id)
    )


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """Read the alerts from all runs."""
    return spark.read.schema(
        "status_code int, msg string, payload string, run_id string"
    ).parquet(outbox)
