"""Builders for small test archives and files. All names, prices and data corruption are synthetic."""

import csv
import io
import random
import unicodedata
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from kilowatch.profile import TARIFF_COLUMNS
from kilowatch.sources.tables import SCHEMAS

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def write_archive(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all archive tables as Parquet. Omitted tables are empty, and omitted columns are null."""
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema(
            [
                (column, _ARROW_TYPES.get(data_type) or pa.type_for_alias(data_type))
                for column, data_type in fields
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def land(folder: Path, files: dict[str, bytes | str]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def make_csv(rows: Iterable[Sequence], **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def make_workbook_from_xml(
    rows_xml: str, shared_strings_xml: str = "", use_1904_epoch: bool = False
) -> bytes:
    """Build a workbook whose first sheet is stored as sheet2.xml. Styles 1 and 2 are date formats; 3 and 4 are not."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(use_1904_epoch)}"/>'
        '<sheets><sheet name="Tarifas" r:id="a"/><sheet name="Notas" r:id="b"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/>'
        f'<Relationship Id="d" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData><row r="1"><c r="A1"><v>7</v></c></row>'
        '<row r="2"><c r="A2"><v>8</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd\\-mmm\\-yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.00 &quot;USD/day&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
        '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="2"/></cellXfs></styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_workbook(rows: Iterable[Sequence]) -> bytes:
    """Build a workbook from rows of strings and dates. Cells whose value is None are omitted."""

    def make_cell_xml(address: str, value) -> str:
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        text = escape(value, {"\r": "&#13;"})
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'

    return make_workbook_from_xml(
        "".join(
            f'<row r="{row_number}">'
            + "".join(
                make_cell_xml(f"{chr(65 + i)}{row_number}", v)
                for i, v in enumerate(row)
                if v is not None
            )
            + "</row>"
            for row_number, row in enumerate(rows, 1)
        )
    )


ALIASES = {
    "ENERGÍA DEL VALLE SA": "VALLE",
    "ENERGIA DEL VALLE S A": "VALLE2",
    "LUZ NORTE": "NORTE",
    "Compañía del Norte": "NORTE",
    "LUZ SUR": "SUR",
    "RED ESTE": "ESTE",
    "AB": "AB",
    "...": "DOTS",
    "COOPERATIVA " * 12 + "UNO": "LARGA",
}
FEEDS = {
    "bo": True,
    "gt": False,
    "hn": True,
    "sv": False,
    "co-x": True,
    "co-y": True,
    "silent": True,
}
_SPELLINGS = [
    *ALIASES,
    unicodedata.normalize("NFD", "ENERGÍA DEL VALLE SA"),
    "luz norte ",
    "LUZ NORT",
    "LUZ NOR",
    "LUZ NO",
    "LUS SUL",
    "RDE ESTE",
    "A",
    "",
    " ",
    "---",
    None,
    "X" + "COOPERATIVA " * 12 + "UN",
    "COOPERATIVA " * 12 + "DOS",
]
_DIRTY_DATES = [
    None,
    "",
    "  ",
    "N/A",
    "NA ",
    "2024-01-05",
    "2024-1-5",
    " 2023-02-28 10:00",
    "01/05/24",
    "13/01/2024",
    "02/30/2024",
    "02/29/2023",
    "2/29/2024",
    "\t1/5/2023x",
    "1/5/20235",
    "1/5/0000",
    "1/1/0001",
    "10/10/1582",
    "12/31/9999",
    "03/31/2024",
    "4/1/2024",
    "45296",
    "1/5/2023\nnote",
    "001/05/2023",
    "１/５/２０２３",
    "00/05/2023",
]
_DIRTY_PRICES = [
    None,
    None,
    "",
    " ",
    "0",
    "0,150",
    " 0.15 ",
    "150",
    "0.0015",
    "-1",
    "$ 1",
    "1,000.5",
    "1.",
    "1\n",
    "999999999.999999",
    "0.1234567",
]
_NOTES = [
    None,
    None,
    None,
    "",
    " x ",
    'a "b", c',
    "one\ntwo",
    "cr\rlf\r\n",
    "back\\slash\\",
    '"',
    "NA",
    "null",
    "#",
    "ñ" * 9000,
]


def _make_dirty_values(rng: random.Random, report_date: date) -> dict:
    def format_dirty_date(value: date) -> str | None:
        variants = [
            f"{value:%m/%d/%Y}",
            f"{value.month}/{value.day}/{value.year} 00:00",
            f"{value:%d/%m/%Y}",
            rng.choice(_DIRTY_DATES),
        ]
        return rng.choices(variants, [8, 3, 1, 3])[0]

    def sample_price() -> str | None:
        return rng.choice(
            [
                "0.15",
                "0.16",
                "0,2",
                rng.choice(_DIRTY_PRICES),
                rng.choice(_DIRTY_PRICES),
            ]
        )

    start_date = (report_date - timedelta(rng.choice([0, 0, 40, 200]))).replace(
        day=rng.choice([1, 1, 15])
    )
    return dict(
        zip(
            TARIFF_COLUMNS,
            [
                format_dirty_date(report_date),
                rng.choice(
                    ["Bolivia"] * 4
                    + [
                        "Honduras",
                        "Salvador",
                        "El Salvador",
                        "bolivia",
                        "Colombia ",
                        None,
                    ]
                ),
                rng.choice(["LUZ SUR", "LUZ NORTE", None, rng.choice(_SPELLINGS)]),
                rng.choice(["R", "R", None]),
                rng.choice(["Energía", None]),
                rng.choice(
                    ["0-50"] * 6
                    + [" >500 ", "9-1", "R", "1-2-3", ">", "1234567890-1", None]
                ),
                sample_price(),
                rng.choice([None, None, sample_price()]),
                rng.choice([None, None, sample_price()]),
                format_dirty_date(start_date),
                format_dirty_date(
                    start_date + timedelta(rng.choice([-1, 0, 13, 29, 30, 90, 400]))
                ),
            ],
        )
    )


def _make_dirty_lines(rng: random.Random) -> list[dict]:
    lines = []

    def add_drop(
        feed: str, drop_date: date, rows: Iterable[dict], delay_hours: int | None = None
    ) -> None:
        hours = rng.choice([-30, 0, 5, 5, 2000]) if delay_hours is None else delay_hours
        arrived_at = datetime.combine(drop_date, datetime.min.time()) + timedelta(
            hours=hours
        )
        for row in rows:
            lateness = rng.choice(
                [timedelta()] * 9 + [timedelta(microseconds=1), timedelta(days=3)]
            )
            lines.append(
                {
                    **row,
                    "feed": feed,
                    "drop_date": drop_date,
                    "arrived_at": arrived_at + lateness,
                }
            )

    for feed, num_rows in [("bo", 12), ("hn", 90), ("sv", 3), ("unlisted", 5)]:
        rows = []
        for drop_index in range(14):
            drop_date = date(2022, 3, 20) + timedelta(
                57 * drop_index + rng.randrange(3)
            )
            if not rows or rng.random() < 0.75:
                new_rows = [
                    {
                        **_make_dirty_values(rng, drop_date),
                        "observaciones": rng.choice(_NOTES),
                    }
                    for _ in range(num_rows)
                ]
                rows = (
                    rng.sample(rows, len(rows) // rng.choice([2, 9]))
                    + new_rows[: rng.choice([num_rows, num_rows, 1])]
                )
            add_drop(feed, drop_date, rows + rng.sample(rows, 1))
    # Add skew: one group of duplicates holds a third of all lines, with more expired lines than fit in an alert.
    duplicate_row = {
        "pais": "Honduras",
        "proveedor": "LUZ SUR",
        "precio_kwh": "0.15",
        "inicio_tarifa": "1/1/2024",
        "fin_tarifa": "3/1/2024",
    }
    add_drop(
        "hn",
        date(2024, 4, 9),
        [duplicate_row] * 1100
        + [{}]
        + [
            {**_make_dirty_values(rng, date(2024, 3, 20)), "observaciones": note}
            for note in _NOTES * 4
        ],
    )
    # Add a chain of supplier renames containing a cycle, followed by a drop with only null suppliers.
    for drop_index, supplier in enumerate(
        ["A", "B", "C", "D", "E", "F", "G", "C", "H", None, "I"]
    ):
        add_drop(
            "gt",
            date(2023, 1, 1) + timedelta(drop_index),
            [{"proveedor": supplier}, {"proveedor": supplier and "stays"}],
            delay_hours=-24 * drop_index,
        )
    add_drop("co-x", date(2023, 9, 30), [{"proveedor": "AB"}], delay_hours=24)
    rng.shuffle(lines)
    return [{**line, "line_id": index - 20} for index, line in enumerate(lines)]


def _make_dirty_uploads(rng: random.Random, lines: list[dict]) -> list[dict]:
    loads = sorted(
        {(line["feed"], line["drop_date"], line["arrived_at"]) for line in lines}
    )
    offsets = [
        timedelta(),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(seconds=-1),
        timedelta(seconds=90.7),
    ]
    upload_events = [
        (
            f"rates_{feed}/rate_{feed}_{drop_date:%Y%m%d}.{rng.choice(['csv', 'xlsx'])}",
            arrived_at - rng.choice(offsets),
        )
        for feed, drop_date, arrived_at in rng.sample(loads, len(loads) * 2 // 3)
    ]
    edge_case_paths = [
        "rates_bo_old/rate_bo_20250101.csv",
        "rates_bo/20200101/rate_bo_20250101.xlsx",
        "rates_bo/rate_bo_20250101.XLSX",
        "rates_gt/rate_gt_20240301_v2.csv",
        "rates_gt/rate_gt_20240230.csv",
        "rates_gt/rate_gt_00000101.csv",
        "rates_gt/rate_gt_202401011.csv",
        "rates_sv/rate_sv_20250101.xlsx",
        "rates_sv/rate_sv_20250101",
        "rates_sv/a.xlsx.xlsx",
        "rates_co-x/plantilla.xlsx",
        "rates_co-y/tarifas 20240101 final.xlsx",
        "rates_co-y/tarifas 20240101 final.csv",
        "rates_hn/rate_bo_20240101.csv",
        "tmp/rate_hn_20240101.csv",
        "rates_/x.csv",
        "rates_hn",
        "rates_zz/rate_zz_20240101.csv",
    ]
    upload_events += [
        (path, datetime(2023, 9, 29) + timedelta(rng.randrange(4)))
        for path in edge_case_paths + [edge_case_paths[0]] * 60
    ]
    uploads = [
        {
            "upload_id": upload_id,
            "path": path,
            "size_bytes": rng.choice([0, 10, 2**40]),
            "uploaded_at": uploaded_at,
            "checksum": rng.choice(["a", "a", "b", "c", None]),
        }
        for upload_id, (path, uploaded_at) in enumerate(
            upload_events + rng.sample(upload_events, 30)
        )
    ]
    return uploads + rng.choices(uploads, k=40)


def _make_dirty_files(rng: random.Random) -> dict[str, bytes]:
    def make_table(
        columns: Sequence[str], num_rows: int, for_workbook: bool = False
    ) -> list[list]:
        rows = [_make_dirty_values(rng, date(2024, 5, 20)) for _ in range(num_rows)]
        for row in rows if for_workbook else ():
            row.update(
                fecha_de_reporte=" ",
                inicio_tarifa=rng.choice(["2024-01-05 10:00", "N/A"]),
                fin_tarifa=date(2024, 6, 29) + timedelta(rng.randrange(3)),
            )
        return [list(columns)] + [
            [row.get((name or "").lower(), rng.choice(_NOTES)) for name in columns]
            for row in rows
        ]

    standard_columns = list(TARIFF_COLUMNS)
    duplicated_table = make_table(standard_columns[1:9], 8)
    return {
        "rates_bo/rate_bo_20240401.csv": make_csv(make_table(standard_columns, 5)),
        "rates_bo/rate_bo_20240501.xlsx": make_workbook(duplicated_table),
        "rates_bo/rate_bo_20240501.csv": make_csv(
            duplicated_table + duplicated_table[1:3]
        ),
        "rates_bo/rate_bo_20240601.csv": make_csv(
            make_table(standard_columns[::-1], 3)
        ),
        "rates_bo/rate_bo_20240601.xlsx": make_workbook(
            make_table(
                [*standard_columns, "Nota", None, "nota", "a.b `c`"],
                20,
                for_workbook=True,
            )
        ),
        "rates_gt/rate_gt_20240501.csv": make_csv(
            make_table(standard_columns, 4), quoting=csv.QUOTE_ALL
        ),
        "rates_gt_old/100% [a+b] ñ/rate_gt_20240610.csv": (BOM + "\r\n").encode()
        + make_csv(
            make_table(
                [name.upper() for name in standard_columns[1:]] + ["", "moneda"], 20
            ),
            lineterminator="\r\n",
        )
        + b'\n\nBolivia\n \n5" tubo,"a""b",\xd1and\xfa'
        + b",x" * 15
        + b'\nHonduras,"cut, short',
        "rates_gt/rate_gt_20240610.xlsx": make_workbook(
            make_table(standard_columns, 2, for_workbook=True)
        ),
        "rates_hn/rate_hn_20240501.xlsx": make_workbook(
            make_table(standard_columns, 6, for_workbook=True)
        ),
        "rates_hn/rate_hn_20240520.xlsx": make_workbook(
            make_table(standard_columns, 6, for_workbook=True)
        )[:-40],
        "rates_hn/rate_hn_20240620.xlsx": make_workbook(
            [
                ["pais", "fin_tarifa"],
                ["Honduras", "1/1/2024"],
                ["Honduras", "13/04/2024"],
            ]
        ),
        "rates_hn/rate_hn_20240620.csv": make_csv(make_table(standard_columns, 3)),
        "rates_sv/rate_sv_20240505.csv": make_csv(make_table(standard_columns, 3)),
        "rates_sv/rate_sv_20240615.csv": b"",
        "rates_sv/rate_sv_20240515.csv": b"\n\r\n",
        "rates_co-x/rate_co-x_20240501.csv": make_csv(make_table(standard_columns, 3)),
        "rates_co-x/rate_co-x_20240602_v2.xlsx": make_workbook(make_table(["pais"], 3)),
        "rates_co-y/rate_co-y_20240603.xlsx": make_workbook([["pais", "solo"]]),
        "rates_co-y/rate_co-y_20240603.csv": b"pais,solo",
        "rates_co-y/notas.txt": b"nothing",
        "rates_zz/rate_zz_20240601.csv": make_csv(make_table(standard_columns, 2)),
        "rates_zz/empty.xlsx": b"",
    }


def write_dirty_archive(folder: Path, seed: int = 7) -> str:
    """Write an archive of dirty, low-cardinality data so that ties and nulls frequently occur together."""
    rng = random.Random(seed)
    lines = _make_dirty_lines(rng)
    reviews = [
        {
            "review_id": review_id,
            "spelling": rng.choice(_SPELLINGS) or "",
            "short_name": rng.choice([None, "SUR", "NORTE", "NEW"]),
            "reviewed_on": date(2023, 9, 29) + timedelta(rng.randrange(4)),
        }
        for review_id in range(40)
    ]
    files = [
        {
            "path": path,
            "content": content,
            "modified_at": (
                datetime(2024, 6, 9)
                if "0401" in path or "202406" in path
                else datetime(2024, 5, 9)
            ),
        }
        for path, content in _make_dirty_files(rng).items()
    ]
    return write_archive(
        folder,
        feeds=[
            {"feed": feed, "workbook": uses_workbook}
            for feed, uses_workbook in FEEDS.items()
        ],
        supplier_aliases=[
            {"full_name": full_name, "short_name": short_name}
            for full_name, short_name in ALIASES.items()
        ],
        spelling_reviews=reviews,
        rate_lines=lines,
        drop_uploads=_make_dirty_uploads(rng, lines),
        drop_files=files,
    )
