"""Reference implementation of the file jobs, computed one file at a time in plain Python.

It shares no code with the library: CSV is parsed with the csv module and workbooks with minidom.
"""

import csv
import io
import re
import zipfile
from collections import Counter
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from xml.dom import minidom

import pyarrow.parquet as pq

from kilowatch.profile import (
    COUNTRY_CODES,
    DATE_COLUMNS,
    MISSING_TOKENS,
    STANDARD_NAMES,
    TARIFF_COLUMNS,
)

AS_OF = date(2024, 6, 30)
csv.field_size_limit(2**24)


def try_make_date(year: str, month: str, day: str) -> date | None:
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def parse_us_date(text: str | None) -> date | None:
    match = re.match(r"[ \t]*(\d{1,2})/(\d{1,2})/(\d{4})(?!\d)", text or "", re.ASCII)
    return match and try_make_date(match[3], match[1], match[2])


def parse_compact_date(text: str) -> date | None:
    return (
        try_make_date(text[:4], text[4:6], text[6:])
        if re.fullmatch("[0-9]{8}", text)
        else None
    )


def parse_filename_date(path: str) -> date | None:
    return parse_compact_date(path.split("_")[-1].split(".")[0])


def parse_csv_records(content: bytes) -> list[list[str | None]]:
    text = io.StringIO(content.decode("utf-8-sig", "replace"), newline="")
    return [[cell or None for cell in record] for record in csv.reader(text) if record]


def read_sheet_cells(content: bytes) -> dict[tuple[int, int], str]:
    """Return the first sheet's cell values keyed by 1-based (row, column); empty for a corrupt workbook."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    [target] = [
        r.getAttribute("Target")
        for r in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
        if r.getAttribute("Id") == rel_id
    ]
    epoch = (
        date(1904, 1, 1)
        if find_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
        == "1"
        else date(1899, 12, 30)
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    formats = [
        style.getAttribute("numFmtId")
        for style in find_elements("xl/styles.xml", "cellXfs")[0].childNodes
    ]
    cells = {}
    for cell in find_elements("xl/worksheets/" + target.split("/")[-1], "c"):
        cell_type, value, address = (
            cell.getAttribute("t"),
            get_text(cell, "v"),
            cell.getAttribute("r"),
        )
        if cell_type == "s":
            value = shared_strings[int(value)]
        elif cell_type in ("b", "e", "inlineStr"):
            value = {
                "b": "True" if value == "1" else "False",
                "e": "",
                "inlineStr": get_text(cell, "t"),
            }[cell_type]
        elif value and formats[int(cell.getAttribute("s") or 0)] in ("14", "22", "164"):
            value = str(epoch + timedelta(int(float(value))))
        if value and (address[1:] == "1" or value not in MISSING_TOKENS):
            cells[int(address[1:]), ord(address[0]) - 64] = value
    width = max([column for row, column in cells if row == 1], default=0)
    return {
        position: value for position, value in cells.items() if position[1] <= width
    }


def _normalize_sheet_date(text: str | None) -> str | None:
    if text is None or not text.strip(" "):
        return None
    date_part = text.strip(" ").split(" ")[0]
    return datetime.strptime(
        date_part, "%Y-%m-%d" if "-" in date_part else "%m/%d/%Y"
    ).strftime("%m/%d/%Y")


@dataclass
class File:
    names: list[str]
    lines: list[dict]

    def tariffs(self) -> list[tuple]:
        return [tuple(line.get(name) for name in TARIFF_COLUMNS) for line in self.lines]

    def others(self) -> list[list[str]]:
        return [
            sorted(
                f"{k}={v}"
                for k, v in line.items()
                if k not in TARIFF_COLUMNS and v is not None
            )
            for line in self.lines
        ]

    def days(self, column: str) -> list[date]:
        return [
            parsed_date
            for line in self.lines
            if (parsed_date := parse_us_date(line.get(column)))
        ]


def read_file(path: str, content: bytes) -> File | None:
    """Parse a CSV file or workbook, returning None if it is unreadable."""
    if path.endswith(".xlsx"):
        cells = read_sheet_cells(content)
        columns = range(1, max([column for _, column in cells], default=0) + 1)
        records = [
            [cells.get((row, column)) for column in columns]
            for row in sorted({row for row, _ in cells})
        ]
        try:
            records[1:] = [
                [
                    _normalize_sheet_date(v) if name in DATE_COLUMNS else v
                    for name, v in zip(records[0], r)
                ]
                for r in records[1:]
            ]
        except ValueError:
            return None
    else:
        records = parse_csv_records(content)
    if not records:
        return None
    header = [(name or "").lower() for name in records[0]]
    names = [
        f"{name or '_c'}{i}" if not name or header.count(name) > 1 else name
        for i, name in enumerate(header)
    ]
    return File(names, [dict(zip(names, record)) for record in records[1:]])


class Expected:
    """Expected output rows, with one method per query."""

    def __init__(self, data_dir: str):
        def read_mapping(table: str, key_col: str, value_col: str) -> dict:
            return {
                row[key_col]: row[value_col]
                for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
            }

        self.feeds = read_mapping("feeds", "feed", "workbook")
        self.aliases = read_mapping("supplier_aliases", "full_name", "short_name")
        self.contents = read_mapping("drop_files", "path", "content")
        self.files = {
            path: read_file(path, content) for path, content in self.contents.items()
        }
        self.drops = {
            feed: sorted(
                (
                    path
                    for path in self.files
                    if re.match(f"rates_{feed}[_/]", path) and f"rate_{feed}_" in path
                ),
                key=lambda path, prefer_xlsx=is_workbook: (
                    path.endswith(".xlsx") != prefer_xlsx,
                    path,
                ),
            )
            for feed, is_workbook in self.feeds.items()
        }
        self.newest = {
            feed: max(paths, key=parse_filename_date)
            for feed, paths in self.drops.items()
            if paths and all(map(parse_filename_date, paths))
        }
        self.loaded = [
            self.files[path] for path in self.newest.values() if self.files[path]
        ]

    def convert_workbooks(self):
        for feed in (feed for feed, is_workbook in self.feeds.items() if is_workbook):
            workbook_paths = sorted(
                path
                for path in self.files
                if path.startswith(f"rates_{feed}/") and path.endswith(".xlsx")
            )
            drop_dates = {
                path: parse_compact_date("".join(re.findall("[0-9]{8}", path)[:1]))
                for path in workbook_paths
            }
            if (
                workbook_paths
                and all(drop_dates.values())
                and (
                    file := self.files[path := max(workbook_paths, key=drop_dates.get)]
                )
            ):
                yield from ((feed, path[:-4] + "csv", *line) for line in file.tariffs())

    def build_raw_snapshot(self):
        return [
            (*line, extras)
            for file in self.loaded
            for line, extras in zip(file.tariffs(), file.others())
        ]

    def _standardized(self, file: File):
        for report_date, country, supplier, *passthrough, start, end in file.tariffs():
            short_name = self.aliases.get(supplier, "Unknown")
            yield parse_us_date(report_date), COUNTRY_CODES.get(
                country
            ), supplier, *passthrough, parse_us_date(start), parse_us_date(
                end
            ), short_name

    def build_std_snapshot(self):
        return [line for file in self.loaded for line in self._standardized(file)]

    incremental_refresh = build_std_snapshot

    def register_rates_table(self):
        row_count = sum(len(file.lines) for file in self.loaded)
        names = {name for file in self.loaded for name in file.names} | {"sply_nm"}
        return [
            (
                STANDARD_NAMES.get(name, name).lower(),
                "date" if name in DATE_COLUMNS else "string",
                row_count,
            )
            for name in names
        ]

    def _expired(self, files: list[File]) -> int:
        return sum(
            end_date <= AS_OF for file in files for end_date in file.days("fin_tarifa")
        )

    def refresh_and_check(self):
        status = 200 if self._expired(self.loaded) else 204
        for feed, paths in self.drops.items():
            path = self.newest.get(feed)
            if file := self.files.get(path):
                row_count = len(file.lines)
                yield feed, "loaded", path, row_count, self._expired(
                    [file]
                ), row_count - len(file.days("fin_tarifa")), status
            else:
                yield feed, (
                    "unreadable" if path else "undated_drop" if paths else "no_drop"
                ), path, 0, 0, 0, status

    def resume_refresh(self):
        row_count = sum(len(file.lines) for file in self.loaded)
        expired_count = self._expired(self.loaded)
        return [
            ("raw", row_count),
            ("standardised", row_count),
            ("export", expired_count),
            ("outbox", min(expired_count, 1)),
        ]

    def backfill_drop_history(self):
        for feed, paths in self.drops.items():
            for path in paths:
                drop_date, file = parse_filename_date(path), self.files[path]
                preferred_path = next(
                    candidate
                    for candidate in paths
                    if parse_filename_date(candidate) == drop_date
                )
                if drop_date and preferred_path == path and file:
                    unknown_count = sum(
                        line.get("proveedor") not in self.aliases for line in file.lines
                    )
                    date_range = min(file.days("inicio_tarifa"), default=None), max(
                        file.days("fin_tarifa"), default=None
                    )
                    yield path, feed, drop_date, "loaded", len(
                        file.lines
                    ), unknown_count, *date_range
                else:
                    yield path, feed, drop_date, (
                        "undated"
                        if not drop_date
                        else "superseded" if preferred_path != path else "unreadable"
                    ), 0, 0, None, None

    def evolve_history_table(self):
        standard_cols = [name.lower() for name in STANDARD_NAMES.values()] + ["sply_nm"]
        rows_by_date = {}
        columns = set(standard_cols)
        for paths in self.drops.values():
            for drop_date, path in {
                parse_filename_date(path): path for path in reversed(paths)
            }.items():
                if drop_date and (file := self.files[path]) and file.lines:
                    extra_cols = {
                        name
                        + "_" * (name in ["feed", "drop_date", *standard_cols]): name
                        for name in file.names
                        if name not in TARIFF_COLUMNS
                    }
                    columns |= extra_cols.keys()
                    for line, values in zip(file.lines, self._standardized(file)):
                        rows_by_date.setdefault(drop_date, []).append(
                            dict(zip(standard_cols, values))
                            | {new: line.get(old) for new, old in extra_cols.items()}
                        )
        date_cols = [STANDARD_NAMES[name].lower() for name in DATE_COLUMNS]
        total_rows = sum(map(len, rows_by_date.values()))
        for drop_date, lines in rows_by_date.items():
            for name in columns:
                values = [line[name] for line in lines if line.get(name) is not None]
                yield drop_date, name, "date" if name in date_cols else "string", len(
                    lines
                ), len(values), len(set(values)), total_rows

    def read_workbook_lines(self):
        return self._numbered_lines(".xlsx")

    def read_workbook_cells(self):
        for path in (path for path in self.files if path.endswith(".xlsx")):
            cells = read_sheet_cells(self.contents[path])
            yield from (
                (path, row, column, cells.get((1, column)), value)
                for (row, column), value in cells.items()
                if row > 1
            )

    def union_csv_drops(self):
        return self._numbered_lines(".csv")

    def _numbered_lines(self, extension: str):
        for path, file in self.files.items():
            if path.endswith(extension) and file:
                yield from (
                    (path, line_number, *line, extras)
                    for line_number, (line, extras) in enumerate(
                        zip(file.tariffs(), file.others()), 1
                    )
                )

    def header_drift(self):
        for feed, paths in self.drops.items():
            sorted_paths = sorted(
                (
                    path
                    for path in paths
                    if parse_filename_date(path) and self.files[path]
                ),
                key=lambda path: (parse_filename_date(path), path),
            )
            for prev_path, path in zip([None, *sorted_paths], sorted_paths):
                cols, prev_cols = (
                    self.files[path].names,
                    self.files[prev_path or path].names,
                )
                reordered = [name for name in cols if name in prev_cols] != [
                    name for name in prev_cols if name in cols
                ]
                missing = sorted(set(TARIFF_COLUMNS) - set(cols))
                yield path, feed, prev_path, sorted(set(cols) - set(prev_cols)), sorted(
                    set(prev_cols) - set(cols)
                ), reordered, missing

    def reconcile_workbook_twins(self):
        for path, workbook in self.files.items():
            if (
                path.endswith(".xlsx")
                and workbook
                and (csv_file := self.files.get(path[:-4] + "csv"))
            ):
                left = Counter(workbook.tariffs())
                right = Counter(csv_file.tariffs())
                yield path, left.total(), right.total(), (left - right).total(), (
                    right - left
                ).total(), left == right
