"""Register folders of Parquet files as external tables in the Spark catalog."""

import json
import posixpath
import re
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from kilowatch.functions.columns import quote_identifier
from kilowatch.session import with_settings
from kilowatch.sources import filesystem

# Only the DataSource V2 Parquet reader supports aggregate pushdown to file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": True,
}


def register_table(spark: SparkSession, table_name: str, folder: str) -> DataFrame:
    """Create or update the external table ``database.table`` with the schema inferred from ``folder``.

    Subfolders named ``column=value`` become partitions, and their schemas are merged.
    A refresh does not pick up new columns, so the table is dropped and recreated if its definition
    has changed. Dropping an external table preserves its files; a managed table with this name is rejected.
    """
    folder = filesystem.qualify_path(spark, folder)
    partition_by = _discover_partition_columns(spark, folder)
    with filesystem.limit_listing_parallelism(spark):
        schema = spark.read.parquet(folder, mergeSchema=bool(partition_by)).schema
    if _is_defined(spark, table_name, folder, partition_by) and scan_table(
        spark, table_name
    ).dtypes != [(f.name, f.dataType.simpleString()) for f in schema]:
        _run_sql(spark, "DROP TABLE", table_name)
    if not spark.catalog.tableExists(table_name):
        _create_table(spark, table_name, folder, schema, partition_by)
    if partition_by:
        _run_sql(spark, "REPAIR TABLE", table_name, "SYNC PARTITIONS")
    return spark.table(table_name)


def extend_table(
    spark: SparkSession,
    table_name: str,
    folder: str,
    base_schema: StructType,
    partition_by: str,
    written_partitions: Collection[str],
) -> DataFrame:
    """Incrementally sync a folder's partitions and columns to the catalog and update table statistics.

    A new table is created with ``base_schema``, which must include ``partition_by``. The schema then
    evolves in place, and columns are never dropped. Only ``written_partitions`` and partitions missing
    from the catalog are scanned for new columns. This also recovers from interrupted or skipped
    calls, and from a lost catalog.
    """
    folder = filesystem.qualify_path(spark, folder)
    if not _is_defined(spark, table_name, folder, [partition_by]):
        filesystem.make_folder(spark, folder)
        _create_table(spark, table_name, folder, base_schema, [partition_by])
    storage_partitions = {
        child.partition("=")[2]
        for child in filesystem.glob_child_names(spark, folder, f"{partition_by}=*")
    }
    catalog_partitions = set(list_partition_values(spark, table_name))
    changed_partitions = sorted(
        storage_partitions - catalog_partitions
        | storage_partitions & set(written_partitions)
    )

    def build_partition_specs(values: Collection[str]) -> list[str]:
        return [
            f"PARTITION ({partition_by} = {_sql_literal(value)})"
            for value in sorted(values)
        ]

    if changed_partitions:
        with filesystem.limit_listing_parallelism(spark):
            merged_schema = spark.read.parquet(
                *(f"{folder}/{partition_by}={value}" for value in changed_partitions),
                mergeSchema=True,
            ).schema
        existing_columns = {
            column.lower() for column in spark.table(table_name).columns
        }
        if new_fields := [
            field
            for field in merged_schema
            if field.name.lower() not in existing_columns
        ]:
            _run_sql(
                spark,
                "ALTER TABLE",
                table_name,
                f"ADD COLUMNS ({_column_ddl(new_fields)})",
            )
    if storage_partitions - catalog_partitions:
        _run_sql(
            spark,
            "ALTER TABLE",
            table_name,
            "ADD IF NOT EXISTS "
            + " ".join(build_partition_specs(storage_partitions - catalog_partitions)),
        )
    if catalog_partitions - storage_partitions:
        _run_sql(
            spark,
            "ALTER TABLE",
            table_name,
            "DROP IF EXISTS "
            + ", ".join(build_partition_specs(catalog_partitions - storage_partitions)),
        )
    with filesystem.limit_listing_parallelism(spark):
        if changed_partitions:
            [partition_spec] = (
                build_partition_specs(changed_partitions)
                if len(changed_partitions) == 1
                else [f"PARTITION ({partition_by})"]
            )
            _run_sql(
                spark,
                "ANALYZE TABLE",
                table_name,
                f"{partition_spec} COMPUTE STATISTICS",
            )
        _run_sql(spark, "ANALYZE TABLE", table_name, "COMPUTE STATISTICS")
    return spark.table(table_name)


def scan_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Refresh and return a catalog table. Raises if the table does not exist."""
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def list_partition_values(spark: SparkSession, table_name: str) -> list[str]:
    """Return the registered partition values of a table with a single partition column."""
    return [
        row.partition.partition("=")[2]
        for row in _run_sql(spark, "SHOW PARTITIONS", table_name).collect()
    ]


def get_catalog_row_count(spark: SparkSession, table_name: str) -> int | None:
    """Return the row count from catalog statistics, or None if unavailable."""
    return _describe_table(spark, table_name).get("statistics", {}).get("num_rows")


def count_rows_from_footers(spark: SparkSession, table_name: str) -> DataFrame | None:
    """Build a row ``count`` query that reads only Parquet footers. Unlike `get_catalog_row_count`, it is never stale.

    Returns None for anything but a plain Parquet table, including views and tables with partitions or storage options.
    """
    try:
        metadata = _describe_table(spark, table_name)
    except AnalysisException as error:
        if error.getCondition() != "NOT_SUPPORTED_COMMAND_FOR_V2_TABLE":
            raise
        return None
    if (
        metadata.get("provider", "").lower() != "parquet"
        or metadata.get("partition_columns")
        or metadata.get("storage_properties")
    ):
        return None
    return (
        with_settings(spark, _AGGREGATE_PUSHDOWN_CONF)
        .read.schema(spark.table(table_name).schema)
        .parquet(metadata["location"])
        .groupBy()
        .count()
    )


def _is_defined(
    spark: SparkSession, table_name: str, folder: str, partition_by: list[str]
) -> bool:
    """Return whether the table exists with this location and partitioning. Drops an external table that does not match."""
    if not re.fullmatch(r"\w+\.\w+", table_name, re.ASCII):
        raise ValueError(
            f"Expected database.table in letters, digits and underscores, not {table_name!r}"
        )
    if not spark.catalog.tableExists(table_name):
        return False
    metadata = _describe_table(spark, table_name)
    if metadata["type"] != "EXTERNAL":
        raise ValueError(
            f"{table_name} is not an external table, and replacing it would delete its data"
        )
    if (
        filesystem.qualify_path(spark, metadata["location"]) == folder
        and metadata.get("partition_columns", []) == partition_by
    ):
        return True
    _run_sql(spark, "DROP TABLE", table_name)
    return False


def _create_table(
    spark: SparkSession,
    table_name: str,
    folder: str,
    schema: StructType,
    partition_by: list[str],
) -> None:
    database = table_name.partition(".")[0]
    if not spark.catalog.databaseExists(database):
        database_location = posixpath.join(posixpath.dirname(folder), f"{database}.db")
        _run_sql(
            spark,
            "CREATE DATABASE IF NOT EXISTS",
            database,
            f"LOCATION {_sql_literal(database_location)}",
        )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    _run_sql(
        spark,
        "CREATE TABLE",
        table_name,
        f"({_column_ddl(schema.fields)}) USING parquet {partition_clause} LOCATION {_sql_literal(folder)}",
    )


def _discover_partition_columns(spark: SparkSession, folder: str) -> list[str]:
    children = filesystem.glob_child_names(spark, folder, "?*=*")
    return (
        [
            unquote(children[0].partition("=")[0]),
            *_discover_partition_columns(spark, f"{folder}/{children[0]}"),
        ]
        if children
        else []
    )


def _describe_table(spark: SparkSession, table_name: str) -> dict:
    return json.loads(
        _run_sql(spark, "DESCRIBE TABLE EXTENDED", table_name, "AS JSON").collect()[0][
            0
        ]
    )


def _run_sql(
    spark: SparkSession, command: str, identifier: str, clauses: str = ""
) -> DataFrame:
    return spark.sql(f"{command} IDENTIFIER({_sql_literal(identifier)}) {clauses}")


def _column_ddl(fields: list[StructField]) -> str:
    return ", ".join(
        f"IDENTIFIER({_sql_literal(quote_identifier(field.name))}) {field.dataType.simpleString()}"
        for field in fields
    )


def _sql_literal(text: str) -> str:
    """Escape text as a SQL string literal. Column names are untrusted input, and Spark would expand ``${...}`` in them."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"
