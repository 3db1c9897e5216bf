"""Decode workbooks whose shared string table is too large for a task's memory.

Most text cells in a sheet are indices into that table. A task streams out the table and the
unresolved sheet, and Spark resolves the indices with a join. Indices are deduplicated within each
chunk of rows, so a string repeated down a whole column does not become a hot key.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.operators.joins import lookup
from kilowatch.profile import MISSING_TOKENS
from kilowatch.sources.stores import Store
from kilowatch.sources.workbooks import (
    CORRUPT_WORKBOOK_ERRORS,
    Workbook,
    decode_workbooks,
    map_workbooks,
    open_workbook,
)
from kilowatch.workspace import materialize, stage

MAX_IN_MEMORY_BYTES = 64 * 1024 * 1024
# Maximum compression ratio of Deflate, the codec used by workbooks.
_MAX_COMPRESSION_RATIO = 1032
_ROWS_PER_CHUNK, _STRINGS_PER_LOT = 500, 2_000
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**22,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 10,
}
_UNRESOLVED_SCHEMA = (
    "path string, header array<string>, problem string, chunk int, numbers array<long>,"
    " rows array<struct<row_no int, cells array<string>, places array<int>>>, first_number long, strings array<string>"
)


class _SharedStringRef(NamedTuple):
    number: int


def decode_workbooks_adaptive(
    files: DataFrame,
    resident_bytes: int = MAX_IN_MEMORY_BYTES,
    sheet: int = 0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Decode like `decode_workbooks`, using a join for files with more than ``resident_bytes`` of shared strings."""
    candidates = files.filter(
        F.length("content") > resident_bytes / _MAX_COMPRESSION_RATIO
    )
    large_files = materialize(
        candidates.filter(
            has_large_shared_strings(
                F.col("content"), F.length("content"), resident_bytes
            )
        ).select("path")
    )
    if large_files.isEmpty():
        return decode_workbooks(files, sheet, carry)
    large_file_chunks = decode_by_join(
        lookup(files, large_files, "path", "semi"), sheet, carry
    )
    return decode_workbooks(
        lookup(files, large_files, "path", "anti"), sheet, carry
    ).unionByName(large_file_chunks)


def has_large_shared_strings(
    file: Column, size: Column, resident_bytes: int, store: Store | None = None
) -> Column:
    """Return whether a workbook's uncompressed shared strings exceed ``resident_bytes``. False if it is unreadable or null.

    ``file`` is the workbook's content, or its path if ``store`` is given. Only the ZIP directory is read,
    and files whose ``size`` is too small to exceed the limit are skipped.
    """

    def exceeds_limit(source: bytes | str | None) -> bool:
        try:
            with open_workbook(source, store) as stream:
                return Workbook(stream).string_bytes() > resident_bytes
        except (FileNotFoundError, PermissionError, *CORRUPT_WORKBOOK_ERRORS):
            return False

    def exceeds_limit_batch(sources: pa.Array) -> pa.Array:
        return pa.array(
            [exceeds_limit(source.as_py()) for source in sources], pa.bool_()
        )

    return F.arrow_udf(exceeds_limit_batch, "boolean")(
        F.when(size > resident_bytes / _MAX_COMPRESSION_RATIO, file)
    )


def decode_by_join(
    files: DataFrame,
    sheet: int = 0,
    carry: Sequence[str] = (),
    store: Store | None = None,
) -> DataFrame:
    """Resolve shared strings with a join, returning the same rows as `decode_workbooks` in smaller chunks.

    If ``store`` is given, tasks also avoid loading the raw file into memory.
    """
    parts = stage(
        map_workbooks(
            files,
            partial(iter_unresolved_parts, sheet=sheet),
            _UNRESOLVED_SCHEMA,
            carry,
            store,
        ),
        _SMALL_ROW_GROUP_OPTIONS,
    )
    strings = parts.select(
        "path", "first_number", F.posexplode("strings").alias("offset", "text")
    )
    indexed_strings = strings.select(
        "path", (F.col("first_number") + F.col("offset")).alias("number"), "text"
    )
    string_refs = parts.select(
        "path", "chunk", F.posexplode("numbers").alias("place", "number")
    )
    # Force a sort-merge join: Parquet sizes are a poor estimate for this text, so Spark must not broadcast either side.
    resolved_refs = string_refs.join(indexed_strings.hint("merge"), ["path", "number"])
    chunk_strings = resolved_refs.groupBy("path", "chunk").agg(
        F.sort_array(F.collect_list(F.struct("place", "text")))["text"].alias("texts")
    )

    def resolve_row(row: Column) -> Column:
        values = F.zip_with(
            row.cells,
            row.places,
            lambda cell, position: F.coalesce(cell, F.get("texts", position)),
        )
        return F.struct(
            row.row_no.alias("row_no"),
            F.transform(
                values, lambda value: F.when(~value.isin(*MISSING_TOKENS), value)
            ).alias("cells"),
        )

    rows = F.filter(
        F.transform("rows", resolve_row),
        lambda row: F.exists(row.cells, lambda cell: cell.isNotNull()),
    )
    chunks = parts.filter(F.col("first_number").isNull()).join(
        chunk_strings.hint("merge"), ["path", "chunk"], "left"
    )
    return chunks.select("path", "header", "problem", rows.alias("rows"), *carry)


def iter_unresolved_parts(workbook: Workbook, sheet: int = 0) -> Iterator[dict]:
    """Yield batches of shared ``strings``, then row chunks with the string indices they reference (``numbers``).

    Only the header's strings stay in memory, because they determine the row width.
    """
    _, first_row = next(workbook.rows(sheet, _SharedStringRef), (0, {}))
    header_indices, header_strings, string_count, strings = (
        {
            cell.number
            for cell in first_row.values()
            if isinstance(cell, _SharedStringRef)
        },
        {},
        0,
        workbook.strings(),
    )
    while batch := list(islice(strings, _STRINGS_PER_LOT)):
        header_strings |= {
            index: text
            for index, text in enumerate(batch, string_count)
            if index in header_indices
        }
        yield {"first_number": string_count, "strings": batch}
        string_count += len(batch)

    def get_string_or_ref(index: int) -> str | _SharedStringRef:
        if index >= string_count:
            raise IndexError(f"no shared string has the number {index}")
        return header_strings.get(index, _SharedStringRef(index))

    for chunk_index, chunk in enumerate(
        workbook.chunks(sheet, get_string_or_ref, _ROWS_PER_CHUNK)
    ):
        ref_positions, rows = {}, []
        for row_no, cells in chunk.get("rows", ()):
            positions = [
                (
                    ref_positions.setdefault(cell.number, len(ref_positions))
                    if isinstance(cell, _SharedStringRef)
                    else None
                )
                for cell in cells
            ]
            rows.append(
                (
                    row_no,
                    [
                        cell if position is None else None
                        for cell, position in zip(cells, positions)
                    ],
                    positions,
                )
            )
        yield chunk | {
            "chunk": chunk_index,
            "numbers": list(ref_positions),
            "rows": rows or None,
        }


# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
