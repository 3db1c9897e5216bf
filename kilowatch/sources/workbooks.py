"""Reader for Excel workbooks, which have no built-in Spark data source.

A workbook is a compressed, non-splittable stream, and a sheet is limited to 1,048,576 rows. Whole
workbooks are therefore distributed across tasks, and each is streamed in chunks of rows.
"""

import io
import math
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from datetime import date, timedelta
from functools import cache
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kilowatch.profile import MISSING_TOKENS
from kilowatch.sources.csv_files import CANNOT_OPEN_MESSAGE
from kilowatch.sources.stores import Store

CHUNK_SCHEMA = "path string, header array<string>, problem string, rows array<struct<row_no int, cells array<string>>>"
_ROWS_PER_CHUNK = 5_000
_XML_BLOCK_BYTES = 64 * 1024
_MISSING = frozenset(MISSING_TOKENS)
# IDs of the built-in number formats that display a date (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)]
)
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
)


def decode_workbooks(
    files: DataFrame, sheet: int = 0, carry: Sequence[str] = ()
) -> DataFrame:
    """Decode one sheet of each workbook, given as ``path`` and ``content``, into chunks of ``rows``.

    Every chunk includes the verbatim ``header`` from row 1. Cells are strings or null, and rows are padded
    or truncated to the header's width. For an empty or corrupt workbook, the last chunk reports the ``problem``.
    The columns listed in ``carry`` are passed through to each chunk. A task holds its workbook's shared
    strings in memory; use `shared_strings` for workbooks that have too many.
    """

    def decode_sheet(workbook: Workbook) -> Iterator[dict]:
        return workbook.chunks(
            sheet, list(workbook.strings()).__getitem__, _ROWS_PER_CHUNK
        )

    return map_workbooks(files, decode_sheet, CHUNK_SCHEMA, carry)


def map_workbooks(
    files: DataFrame,
    decode: Callable[["Workbook"], Iterator[dict]],
    schema: str,
    carry: Sequence[str],
    store: Store | None = None,
) -> DataFrame:
    """Return the rows ``decode`` yields for each workbook, read from ``content`` or, if a store is given, from ``path``."""
    schema = StructType([*StructType.fromDDL(schema), *files.select(*carry).schema])
    arrow_schema = to_arrow_schema(schema)

    def decode_file(file: dict) -> Iterator[dict]:
        try:
            with open_workbook(file.get("content", file["path"]), store) as stream:
                yield from (
                    decode(Workbook(stream))
                    if stream.seek(0, io.SEEK_END)
                    else [{"problem": "empty file"}]
                )
        except (FileNotFoundError, PermissionError):
            yield {"problem": CANNOT_OPEN_MESSAGE}
        except CORRUPT_WORKBOOK_ERRORS as error:
            yield {"problem": f"broken workbook: {error}"}

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            yield from (
                pa.RecordBatch.from_pylist([file | row], arrow_schema)
                for row in decode_file(file)
            )

    return files.select("path", *([] if store else ["content"]), *carry).mapInArrow(
        decode_partition, schema
    )


def open_workbook(file: bytes | str | None, store: Store | None) -> BinaryIO:
    """Open a seekable stream over ``file``, which is a path if a store is given and raw bytes otherwise."""
    if file is None:
        raise FileNotFoundError
    return store.open(file) if store else io.BytesIO(file)


class Workbook:
    """Reader for the XML parts of an open workbook. Large parts are streamed."""

    def __init__(self, stream: BinaryIO) -> None:
        self._archive = zipfile.ZipFile(stream)
        self._parts = {}
        self._book = ElementTree.fromstring(self._archive.read("xl/workbook.xml"))
        for relationship in ElementTree.fromstring(
            self._archive.read("xl/_rels/workbook.xml.rels")
        ):
            target = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            self._parts[relationship.attrib["Id"]] = self._parts[
                posixpath.basename(relationship.attrib["Type"])
            ] = target

    def string_bytes(self) -> int:
        """Return the uncompressed size of the shared string table. Reads of the table never exceed this size."""
        return (
            self._archive.getinfo(self._parts["sharedStrings"]).file_size
            if "sharedStrings" in self._parts
            else 0
        )

    def strings(self) -> Iterator[str]:
        return map(
            _extract_text,
            (
                _iter_children(self._archive, self._parts["sharedStrings"], "*")
                if "sharedStrings" in self._parts
                else ()
            ),
        )

    def chunks(
        self, sheet: int, get_shared_string: Callable[[int], object], chunk_size: int
    ) -> Iterator[dict]:
        """Yield a chunk with only the ``header``, then chunks with the header and up to ``chunk_size`` ``rows``."""
        rows = self.rows(sheet, get_shared_string)
        row_no, header_cells = next(rows, (0, {}))
        if row_no != 1:
            yield {"problem": "no header"}
            return
        columns = range(max(header_cells) + 1)
        header = [header_cells.get(column) for column in columns]
        normalized_rows = (
            (
                row_no,
                [None if (cell := row.get(i)) in _MISSING else cell for i in columns],
            )
            for row_no, row in rows
        )
        non_empty_rows = (
            (row_no, cells) for row_no, cells in normalized_rows if any(cells)
        )
        yield {"header": header}
        while chunk := list(islice(non_empty_rows, chunk_size)):
            yield {"header": header, "rows": chunk}

    def rows(
        self, sheet: int, get_shared_string: Callable[[int], object]
    ) -> Iterator[tuple[int, dict]]:
        """Yield each non-empty row as its row number and its cell values keyed by column index."""
        archive, parts = self._archive, self._parts
        sheet_attrs = {
            name.rpartition("}")[2]: value
            for name, value in self._book.findall(".//{*}sheet")[sheet].items()
        }
        date_styles = (
            _find_date_styles(ElementTree.fromstring(archive.read(parts["styles"])))
            if "styles" in parts
            else ()
        )
        from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in self._book.iterfind("{*}workbookPr")
        )

        column_index = cache(_column_index)
        serial_to_iso_date = cache(_serial_to_iso_date)
        row_no = 0
        for row in _iter_children(archive, parts[sheet_attrs["id"]], "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            column = -1
            cell_values = {}
            value_tag = row.tag.removesuffix("row") + "v"
            for cell in row:
                address = cell.get("r")
                column = (
                    column_index(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                cell_type, value = cell.get("t", "n"), cell.findtext(value_tag)
                if cell_type == "inlineStr":
                    value = "".join(
                        [
                            _extract_text(item)
                            for item in cell
                            if item.tag.endswith("}is")
                        ]
                    )
                elif not value or cell_type == "e":
                    continue
                elif cell_type == "s":
                    if "-" in value:
                        raise IndexError(f"no shared string has the number {value}")
                    value = get_shared_string(int(value))
                elif cell_type == "b":
                    value = str(value in ("1", "true"))
                elif cell_type == "d":
                    value = value.partition("T")[0]
                elif cell_type == "n" and cell.get("s", "0") in date_styles:
                    value = serial_to_iso_date(value, from_1904)
                if value:
                    cell_values[column] = value
            if cell_values:
                yield row_no, cell_values


def _iter_children(
    archive: zipfile.ZipFile, part: str, parent_xpath: str
) -> Iterator[Element]:
    """Stream the children of an element in an XML part, keeping only one block of them in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while block := stream.read(_XML_BLOCK_BYTES):
            parser.feed(block)
            for parent in document.iterfind(parent_xpath):
                # The last child may not be fully parsed yet.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_xpath}/*")


def _extract_text(item: Element) -> str:
    """Extract the text of a plain or rich text string, excluding phonetic guides."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return item[0].text or ""
    runs = (
        run for child in item if not child.tag.endswith("}rPh") for run in child.iter()
    )
    return "".join(run.text or "" for run in runs if run.tag.endswith("}t"))


def _column_index(letters: str) -> int:
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    if not 1 <= index <= 16_384:
        raise ValueError(f"no column is called {letters!r}")
    return index - 1


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that format a number as a date."""
    date_format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = re.sub(
            r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].',
            "",
            custom_format.attrib["formatCode"].lower(),
        )
        is_date = re.search("[dy]", code) or (
            "m" in code and not re.search("[hs]", code)
        )
        (date_format_ids.add if is_date else date_format_ids.discard)(
            int(custom_format.attrib["numFmtId"])
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in date_format_ids
    }


def _serial_to_iso_date(serial: str, from_1904: bool) -> str:
    try:
        days = math.floor(float(serial))
        # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = (
            date(1904, 1, 1) if from_1904 else date(1899, 12, 31 if days < 60 else 30)
        )
        return (epoch + timedelta(days)).isoformat()
    except (OverflowError, ValueError):
        return serial


# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
