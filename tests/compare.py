"""Helpers for comparing tables as multisets of rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from kilowatch.plans import sql
from kilowatch.sources.tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each archive table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""

    def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
        return sorted(
            map(tuple, rows),
            key=lambda row: [repr(v) for v in row if not isinstance(v, float)],
        )

    def values_equal(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    actual_rows = sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_equal, left, right)
        ), f"got {left}\nnot {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the result of the named SQL query."""
    result = connect(data_dir).execute(sql.load_query(query_name))
    assert df.dtypes == [
        (column[0], _to_spark_type(str(column[1]))) for column in result.description
    ]
    assert_same_rows(df, result.fetchall())


def _to_spark_type(duckdb_type: str) -> str:
    return (
        f"array<{_to_spark_type(duckdb_type[:-2])}>"
        if duckdb_type.endswith("[]")
        else _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())
    )
