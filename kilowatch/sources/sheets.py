"""Parse CSV files and workbooks into a common row schema, regardless of their headers.

Each row has its file's ``path`` and a ``row_no``. Rows numbered 0 hold only file metadata: the
``header`` or a ``problem``. Data rows expose their values in two layouts, and Spark computes
only the one that is selected:

- `POSITIONAL_LAYOUT`: the file's lowercase column ``names``, and the ``cells`` in that order.
- `NAMED_LAYOUT`: the eleven tariff columns, with any extra columns in ``other_names`` and ``other_values``.
"""

from collections.abc import Callable, Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.columns import ColumnOrName, bind_once, quoted_col
from kilowatch.functions.dates import (
    DateParser,
    coerce_date,
    format_date,
    parse_date_with_formats,
)
from kilowatch.functions.paths import is_workbook
from kilowatch.operators.joins import lookup
from kilowatch.profile import DATE_COLUMNS, DATE_FORMATS, TARIFF_COLUMNS
from kilowatch.sources import csv_files
from kilowatch.sources.shared_strings import decode_workbooks_adaptive
from kilowatch.workspace import materialize, stage

MAX_COLUMNS = 16_384
POSITIONAL_LAYOUT = ("names", "cells")
NAMED_LAYOUT = (*TARIFF_COLUMNS, "other_names", "other_values")
_METADATA_COLUMNS = ("path", "row_no", "header", "problem")


def parse_file_rows(files: DataFrame) -> DataFrame:
    """Parse files given as ``path`` and ``content`` into rows. Anything other than a workbook is read as CSV."""
    workbook_rows = parse_workbook_rows(
        decode_workbooks_adaptive(files.filter(is_workbook("path")))
    )
    return parse_csv_rows(
        csv_files.parse_archived_files(files.filter(~is_workbook("path")))
    ).unionByName(workbook_rows)


def parse_csv_rows(record_batches: DataFrame) -> DataFrame:
    """Parse the records produced by `csv_files` into rows, numbered from 1 within each file."""
    records = _resolve_column_names(record_batches).select(
        "*", F.posexplode_outer("records").alias("offset", "record")
    )
    row_no = F.coalesce(F.col("first_row").cast("long") + F.col("offset"), F.lit(0))
    return _with_both_layouts(
        records.withColumns(
            {
                "row_no": row_no,
                "header": F.when(row_no == 0, F.col("header")),
                "cells": F.when(row_no > 0, csv_files.cell_texts("record")),
            }
        )
    )


def parse_workbook_rows(
    chunks: DataFrame, date_parser: DateParser = coerce_date
) -> DataFrame:
    """Explode decoded workbooks into rows, keeping sheet row numbers and formatting date columns as MM/dd/yyyy.

    ``date_parser`` converts a cell to a date and may depend on the file's ``path``. If the
    chunks have a ``date_formats`` column, its patterns are tried first.
    """
    format_columns = [name for name in chunks.columns if name == DATE_FORMATS]
    rows = _resolve_column_names(chunks).select("*", F.inline_outer("rows"))

    def normalize_cell(name: Column, value: Column) -> Column:
        parsed_date = F.coalesce(
            *(parse_date_with_formats(value, formats) for formats in format_columns),
            date_parser(value),
        )
        return F.when(name.isin(*DATE_COLUMNS), format_date(parsed_date)).otherwise(
            value
        )

    def get_date_error(raw: Column, normalized: Column) -> Column:
        return F.when(
            normalized.isNull() & (F.trim(raw) != ""),
            F.concat(F.lit("not a date: "), raw),
        )

    normalized_rows = rows.withColumn(
        "dated", F.zip_with("header", "cells", normalize_cell)
    )
    return _with_both_layouts(
        normalized_rows.withColumns(
            {
                "row_no": F.coalesce(F.col("row_no").cast("long"), F.lit(0)),
                "header": F.when(F.col("row_no").isNull(), F.col("header")),
                "cells": F.col("dated"),
                "problem": F.coalesce(
                    "problem", F.array_min(F.zip_with("cells", "dated", get_date_error))
                ),
            }
        )
    )


def select_layout(rows: DataFrame, layout: Sequence[str] = NAMED_LAYOUT) -> DataFrame:
    """Select the metadata columns and a single layout for storage."""
    return rows.select(*_METADATA_COLUMNS, *layout)


def filter_metadata_rows(rows: DataFrame) -> DataFrame:
    """Keep only the rows that hold a file's header or the reason it is unreadable."""
    return rows.filter((F.col("row_no") == 0) | F.col("problem").isNotNull())


def to_named_layout(df: DataFrame) -> DataFrame:
    """Convert a DataFrame of string columns to `NAMED_LAYOUT`. The inverse of `Sheets.table`."""
    existing_columns = {name.lower() for name in df.columns}
    extra_columns = [name for name in df.columns if name.lower() not in TARIFF_COLUMNS]
    return df.select(
        *[
            (
                F.col(name) if name in existing_columns else F.lit(None).cast("string")
            ).alias(name)
            for name in TARIFF_COLUMNS
        ],
        F.array(*[F.lower(F.lit(name)) for name in extra_columns])
        .cast("array<string>")
        .alias("other_names"),
        F.array(*map(quoted_col, extra_columns))
        .cast("array<string>")
        .alias("other_values"),
    )


def get_cell(name: str) -> Column:
    """Return a row's value for column ``name`` (case-insensitive), or null if its file lacks that column."""
    if name.lower() in TARIFF_COLUMNS:
        return F.col(name.lower()).alias(name)
    return F.get(
        "other_values",
        (F.array_position("other_names", F.lower(F.lit(name))) - 1).cast("int"),
    ).alias(name)


def get_extra_cells() -> Column:
    """Return a row's non-tariff values as a sorted array of ``name=value`` strings."""
    pairs = F.zip_with(
        "other_names",
        "other_values",
        lambda name, value: F.concat(name, F.lit("="), value),
    )
    return F.sort_array(F.array_compact(pairs)).alias("other_cells")


def apart_from(names: ColumnOrName, reserved: Collection[str]) -> Column:
    """Lowercase a file's column names, appending ``_`` to each ``reserved`` name until it is unique in the file."""

    def escape_reserved_names(lowercase_names: Column) -> Column:
        def escape_name(name: Column) -> Column:
            candidates = F.transform(
                F.sequence(F.lit(1), F.array_size(lowercase_names)),
                lambda suffix_length: F.concat(
                    name, F.repeat(F.lit("_"), suffix_length)
                ),
            )
            return F.when(
                name.isin(*reserved), F.array_except(candidates, lowercase_names)[0]
            ).otherwise(name)

        return F.transform(lowercase_names, escape_name)

    return bind_once(
        F.transform(names, lambda name: F.lower(name)), escape_reserved_names
    )


def _resolve_column_names(files: DataFrame) -> DataFrame:
    """Resolve unique column names and the positions of the tariff columns, once per file.

    Blank names become ``_c<position>``, and duplicates get their position appended. If a generated name
    collides with another, the position is appended again, after a run of ``_`` longer than any in the header.
    """

    def add_position_suffixes(
        names: Column, separator: Column, can_rename: Callable[[Column], Column]
    ) -> Column:
        def find_duplicates(sorted_names: Column) -> Column:
            return F.array_distinct(
                F.filter(
                    sorted_names,
                    lambda name, index: name == F.get(sorted_names, index + 1),
                )
            )

        def rename_columns(duplicates: Column) -> Column:
            def make_unique(name: Column, index: Column) -> Column:
                needs_suffix = name.isNull() | (
                    F.array_contains(duplicates, F.lower(name)) & can_rename(index)
                )
                return F.when(
                    needs_suffix,
                    F.concat(
                        F.coalesce(name, F.lit("_c")), separator, index.cast("string")
                    ),
                ).otherwise(name)

            return F.transform(names, make_unique)

        return bind_once(
            bind_once(
                F.sort_array(F.transform(names, lambda name: F.lower(name))),
                find_duplicates,
            ),
            rename_columns,
        )

    def resolve_collisions(names: Column) -> Column:
        longest_underscore_run = F.coalesce(
            F.array_max(F.regexp_extract_all(F.array_join(names, ","), F.lit("_+"), 0)),
            F.lit(""),
        )
        return add_position_suffixes(
            names,
            F.concat(longest_underscore_run, F.lit("_")),
            lambda index: ~F.get(names, index).eqNullSafe(F.get("header", index)),
        )

    renamed_df = files.withColumn(
        "header",
        bind_once(
            add_position_suffixes(
                F.col("header"), F.lit(""), lambda index: F.lit(True)
            ),
            resolve_collisions,
        ),
    )
    tariff_columns_sql = f"array{TARIFF_COLUMNS}"
    return renamed_df.selectExpr(
        "*", "transform(header, name -> lower(name)) AS names"
    ).selectExpr(
        "*",
        f"transform({tariff_columns_sql}, name -> int(array_position(names, name)) - 1) AS places",
        f"array_compact(transform(names, (name, at) -> IF(array_contains({tariff_columns_sql}, name), NULL, at))) AS other_places",
    )


def _with_both_layouts(rows: DataFrame) -> DataFrame:
    """Project both layouts, converting empty cells to null and dropping cells beyond the header width."""
    return rows.selectExpr(
        *_METADATA_COLUMNS,
        "names",
        "transform(slice(cells, 1, array_size(names)), cell -> nullif(cell, '')) AS cells",
        *[
            f"nullif(get(cells, places[{index}]), '') AS {name}"
            for index, name in enumerate(TARIFF_COLUMNS)
        ],
        "transform(other_places, at -> names[at]) AS other_names",
        "transform(other_places, at -> nullif(get(cells, at), '')) AS other_values",
    )


class Sheets:
    """Stored rows from multiple files, with each file classified as readable or unreadable.

    A single invalid date makes a whole workbook unreadable, so readability is known only after all rows are decoded.
    """

    def __init__(self, stored_rows: DataFrame):
        self.rows = stored_rows

    @classmethod
    def staged(cls, rows: DataFrame, layout: Sequence[str] = NAMED_LAYOUT) -> "Sheets":
        """Stage the rows in the shared folder so they are decoded only once."""
        return cls(stage(select_layout(rows, layout)))

    @cached_property
    def files(self) -> DataFrame:
        """One row per file: its ``path``, ``header`` and, if it is unreadable, the ``problem``."""
        metadata_rows = filter_metadata_rows(self.rows)
        problem = F.coalesce(
            F.min("problem"), F.when(F.max("header").isNull(), "no header")
        )
        return materialize(
            metadata_rows.groupBy("path").agg(
                F.max("header").alias("header"), problem.alias("problem")
            )
        )

    @property
    def readable(self) -> DataFrame:
        return self.files.filter(F.col("problem").isNull()).drop("problem")

    @cached_property
    def lines(self) -> DataFrame:
        """The data rows of the readable files."""
        unreadable_paths = self.files.filter(F.col("problem").isNotNull()).select(
            "path"
        )
        data_rows = self.rows.filter(F.col("row_no") > 0).drop("header", "problem")
        return lookup(data_rows, unreadable_paths, "path", "anti")

    def numbered_lines(self) -> DataFrame:
        """Return `lines` with a ``line_no`` starting at 1 in each file.

        CSV rows reuse ``row_no``. Each workbook is numbered in a single task, whose size is bounded by the sheet row limit.
        """
        line_no = (
            F.row_number()
            .over(Window.partitionBy("path").orderBy("row_no"))
            .cast("long")
        )
        workbook_rows = self.lines.filter(is_workbook("path")).withColumn(
            "line_no", line_no
        )
        return (
            self.lines.filter(~is_workbook("path"))
            .withColumn("line_no", F.col("row_no"))
            .unionByName(workbook_rows)
        )

    @cached_property
    def _first_columns(self) -> list[str]:
        first_occurrences = (
            self._names()
            .groupBy(F.lower("name"))
            .agg(F.min(F.struct("path", "position", "name")).alias("first"))
        )
        return [
            row.name
            for row in first_occurrences.orderBy("first")
            .select("first.name")
            .take(MAX_COLUMNS + 1)
        ]

    def _names(self) -> DataFrame:
        return self.readable.select(
            "path",
            F.size("header").alias("width"),
            F.posexplode("header").alias("position", "name"),
        )

    @property
    def columns(self) -> list[str]:
        """The readable files' column names, deduplicated case-insensitively, keeping first-seen order and casing."""
        if len(self._first_columns) > MAX_COLUMNS:
            raise ValueError(
                f"The files have more than {MAX_COLUMNS} different columns between them"
            )
        return self._first_columns

    def within_column_limit(self) -> "Sheets":
        """Mark the widest files unreadable if the merged schema would exceed `MAX_COLUMNS`.

        Files are accepted in ascending order of column count. Once a file exceeds the limit, later
        files are accepted only if they add no new columns.
        """
        if len(self._first_columns) <= MAX_COLUMNS:
            return self
        names = self._names().select(
            F.lower("name").alias("name"), F.struct("width", "path").alias("file")
        )
        first_occurrences = materialize(
            names.groupBy("name").agg(F.min("file").alias("first"))
        )
        cutoff_file = (
            first_occurrences.orderBy("first")
            .limit(MAX_COLUMNS + 1)
            .agg(F.max("first"))
            .scalar()
        )
        rejected_paths = (
            lookup(
                names,
                materialize(first_occurrences.filter(F.col("first") >= cutoff_file)),
                "name",
                "semi",
            )
            .select("file.path")
            .distinct()
        )
        error_rows = rejected_paths.select(
            "path",
            F.lit(0).cast("long").alias("row_no"),
            F.lit("too many columns").alias("problem"),
        )
        return Sheets(
            self.rows.unionByName(materialize(error_rows), allowMissingColumns=True)
        )

    def table(self, required_columns: Sequence[str] = ()) -> DataFrame:
        """Union all data rows by column name, adding ``required_columns`` and filling missing columns with null."""
        existing_columns = {name.lower() for name in self.columns}
        names = self.columns + [
            name for name in required_columns if name not in existing_columns
        ]
        return self.lines.select(*map(get_cell, names or TARIFF_COLUMNS))
