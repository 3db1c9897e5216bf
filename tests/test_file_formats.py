"""Tests for reading CSV files and workbooks. All files, including the corrupt ones, are synthetic."""

import bz2
import gzip
import random

import pytest
from pyspark.sql import functions as F

from kilowatch.sources import csv_files, sheets, sinks, stores
from kilowatch.sources.landing import LandingFolder
from kilowatch.sources.workbooks import decode_workbooks
from tests.archives import BOM, make_csv, land, make_workbook, make_workbook_from_xml
from tests.brute_force import parse_csv_records
from tests.compare import assert_same_rows, collect_rows

EDGE_CASE_VALUES = [
    None,
    "plain",
    " x ",
    'a "b", c',
    "one\ntwo",
    "\n\n",
    "cr\r\nlf",
    "back\\",
    '"',
    '""',
    ",",
    "NA",
    "ñ",
]


def make_files_df(spark, files: dict[str, bytes]):
    return spark.createDataFrame(list(files.items()), "path string, content binary")


def numbered_lines(rows_df) -> list[tuple]:
    return collect_rows(
        rows_df.filter(F.col("row_no") > 0).select("path", "row_no", "names", "cells")
    )


@pytest.fixture(scope="module")
def tangled() -> dict[str, bytes]:
    """Build CSV files where most newlines are inside quoted fields and some quotes are literal characters."""
    rng = random.Random(1)
    rows = [["a", "b", "c"]] + [rng.choices(EDGE_CASE_VALUES, k=3) for _ in range(400)]
    return {
        "unix.csv": make_csv(rows, lineterminator="\n")
        + b'5" pipe,x,y\n\n'
        + make_csv(rows[:50]),
        "odd [name] {1}+%20.csv": (BOM + "\r\n" * 9).encode()
        + make_csv(rows)
        + b'1,2,"cut\nshort',
        "marks.csv": (BOM + "a,b,c\n" + f"{BOM}x,{BOM}y,z\n" * 40).encode(),
        "cut in a letter.csv": make_csv(rows[:20]) + b'1,2,"Espa\xc3',
        "cut after a line.csv": BOM.encode() + make_csv(rows[:20]) + b'1,2,"cut\n',
    }


def expected_lines(files: dict[str, bytes]) -> list[tuple]:
    records_by_path = {
        path: parse_csv_records(content) for path, content in files.items()
    }
    return [
        (path, row_no, records[0], cells)
        for path, records in records_by_path.items()
        for row_no, cells in enumerate(records)
        if row_no
    ]


@pytest.mark.parametrize("split_bytes", [150, 10**6])
def test_landing_read_is_independent_of_split_size_and_compression(
    spark, tmp_path, tangled, split_bytes
):
    uncompressed_files = tangled | {
        "a.csv.gz": tangled["unix.csv"],
        "b.csv.bz2": tangled["marks.csv"],
    }
    landed_files = uncompressed_files | {
        "a.csv.gz": gzip.compress(uncompressed_files["a.csv.gz"]),
        "b.csv.bz2": bz2.compress(uncompressed_files["b.csv.bz2"]),
    }
    landing = LandingFolder(
        spark, land(tmp_path, landed_files), split_bytes, compressed=(".gz", ".bz2")
    )
    assert_same_rows(
        numbered_lines(landing.read(landing.paths())),
        expected_lines(uncompressed_files),
    )


def test_corrupt_or_missing_files_do_not_affect_other_files(spark, tmp_path):
    valid_gzip = gzip.compress(b"a\n" + b"".join(b"%d\n" % i for i in range(5000)))
    corrupt_files = {
        "torn.csv.gz": valid_gzip[:-99],
        "headless.csv.gz": valid_gzip[2:],
        "checksum.csv.gz": valid_gzip[:-8] + bytes(8),
        "misnamed.csv.gz": "a\n1",
    }
    landing = LandingFolder(
        spark,
        land(tmp_path, corrupt_files | {"empty.csv.gz": b"", "10:30 fine.csv": "a\n1"}),
        1000,
    )
    paths_df = landing.paths().union(
        spark.createDataFrame(
            [("gone.csv",), ("gone.xlsx",), ("gone.csv.gz",)], "path string"
        )
    )
    parsed = sheets.Sheets.staged(landing.read(paths_df))
    expected_errors = dict.fromkeys(
        [*corrupt_files, "gone.csv", "gone.xlsx", "gone.csv.gz"],
        csv_files.CANNOT_OPEN_MESSAGE,
    )
    assert dict(
        collect_rows(parsed.files.select("path", "problem"))
    ) == expected_errors | {"empty.csv.gz": "no header", "10:30 fine.csv": None}
    assert parsed.lines.count() == 1


def test_archived_files_parse_correctly_in_chunks(spark, tangled):
    files = tangled | {"blank.csv": b"\n" * 200, "small.csv": b"a\n1"}
    chunks_df = csv_files.parse_archived_files(
        make_files_df(spark, files), split_bytes=100, lines_per_piece=7
    )
    assert chunks_df.agg(F.max(F.size("records"))).first()[0] == 7
    assert_same_rows(
        numbered_lines(sheets.parse_csv_rows(chunks_df)), expected_lines(files)
    )


def test_columns_are_aligned_by_per_file_headers(spark):
    files = {
        "1.csv": b"pais,a,A,,Nota\nBolivia,1,2,3,4,surplus\nshort",
        "2.csv": b"NOTA,PAIS\n\xd1,Honduras",
    }
    df = sheets.Sheets.staged(
        sheets.parse_file_rows(make_files_df(spark, files))
    ).table()
    assert df.columns == ["pais", "a1", "A2", "_c3", "Nota"]
    assert_same_rows(
        df,
        [
            ("Bolivia", "1", "2", "3", "4"),
            ("short", None, None, None, None),
            ("Honduras", None, None, None, "\N{REPLACEMENT CHARACTER}"),
        ],
    )


def test_csv_record_serialization_round_trips(spark):
    rows = [
        ([left, right],) for left in EDGE_CASE_VALUES for right in EDGE_CASE_VALUES
    ] + [([None],)]
    records_df = spark.createDataFrame(rows, "cells array<string>").select(
        csv_files.to_record("cells").alias("record")
    )
    assert_same_rows(
        records_df.select(csv_files.cells(F.regexp_replace("record", r"\n\z", ""))),
        rows,
    )


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    rows = [(i, text) for i, text in enumerate(EDGE_CASE_VALUES)]
    df = spark.createDataFrame(rows, "id int, text string")
    sinks.write_csv(df.union(df), str(tmp_path / "export"))
    sinks.write_csv(df, str(tmp_path / "export"))
    assert_same_rows(sinks.read_csv(spark, str(tmp_path / "export"), df.schema), rows)


def test_manifest_lists_all_source_files_and_excludes_internal_files(spark, tmp_path):
    source_files = {
        "a/b c/full.csv": "x\n",
        "a/empty.csv": "",
        "_hidden": "x",
        ".a/_b/.c": "x",
        "a/10:30.csv": "x",
        "a/.lone.crc": "x",
    }
    landing = LandingFolder(
        spark,
        land(
            tmp_path,
            source_files | {"a/.empty.csv.crc": "x", f"a/.{'0' * 32}.partial": "x"},
        ),
    )
    assert_same_rows(
        landing.manifest().select("path", "size_bytes"),
        [(path, len(text)) for path, text in source_files.items()],
    )


def test_generated_column_names_do_not_collide(spark):
    files = {"1.csv": b"a,b,c,d,e,f,x,x,x6,,_C9,x6_6\n0,1,2,3,4,5,6,7,8,9,10,11"}
    df = sheets.Sheets.staged(
        sheets.parse_file_rows(make_files_df(spark, files))
    ).table()
    assert df.columns[6:] == ["x6__6", "x7", "x6", "_c9__9", "_C9", "x6_6"]
    assert_same_rows(df, [tuple(map(str, range(12)))])


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leads out of its folder"):
        stores.write_files(
            make_files_df(spark, {"../escaped.csv": b"x"}), str(tmp_path / "inside")
        )
    assert not (tmp_path / "escaped.csv").exists()


HEADER = '<row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c><c r="B1" t="str"><v>y</v></c></row>'
SHARED_STRINGS = "<si><t>Año</t></si><si><r><t>ri</t></r><r><rPr/><t>ch</t></r><rPh><t>guide</t></rPh></si>"
CELLS = {
    '<c r="A2" t="s"><v>0</v></c>': "Año",
    '<c r="A2" t="s"><v>1</v></c>': "rich",
    '<c r="A2" t="inlineStr"><is><t xml:space="preserve"> a&amp;b </t></is></c>': " a&b ",
    '<c r="A2"><v>100</v></c>': "100",
    '<c r="A2" s="3"><v>0.15</v></c>': "0.15",
    '<c r="A2" s="1"><v>45296</v></c>': "2024-01-05",
    '<c r="A2" s="2"><v>45296.5</v></c>': "2024-01-05",
    '<c r="A2" s="1"><v>59</v></c>': "1900-02-28",
    '<c r="A2" t="b"><v>1</v></c>': "True",
    '<c r="A2"><f>1+1</f><v>2</v></c>': "2",
    '<c r="A2" t="e"><v>#DIV/0!</v></c>': None,
    '<c r="A2" t="str"><v>N/A</v></c>': None,
    '<c r="A2" s="1"/>': None,
    "": None,
}


def test_decodes_all_workbook_cell_types(spark):
    def make_workbook_with_cell(cell: str, use_1904_epoch: bool = False) -> bytes:
        row = f'<row r="2">{cell}<c r="B2"><v>1</v></c><c r="C2"><v>2</v></c></row>'
        return make_workbook_from_xml(HEADER + row, SHARED_STRINGS, use_1904_epoch)

    files = {cell: make_workbook_with_cell(cell) for cell in CELLS} | {
        "1904": make_workbook_with_cell(
            '<c r="A2" s="1"><v>43834</v></c>', use_1904_epoch=True
        )
    }
    decoded_df = decode_workbooks(make_files_df(spark, files)).select(
        "path", F.inline("rows")
    )
    assert_same_rows(
        decoded_df,
        [
            (path, 2, [text, "1"])
            for path, text in (CELLS | {"1904": "2024-01-05"}).items()
        ],
    )


def test_streams_all_rows_of_large_sheet(spark):
    rows = [["id", "note"]] + [[str(i), "ñ" * (i % 50) or None] for i in range(12_000)]
    decoded_df = decode_workbooks(
        make_files_df(spark, {"long.xlsx": make_workbook(rows)})
    ).select(F.inline("rows"))
    assert_same_rows(decoded_df, list(enumerate(rows, 1))[1:])


def test_unreadable_workbooks_report_errors_and_return_no_rows(spark):
    files = {
        "empty.xlsx": b"",
        "text.xlsx": b"not a workbook",
        "torn.xlsx": make_workbook_from_xml(
            HEADER + '<row r="2"><c r="A2"><v>1</v></c></row><row>'
        ),
        "headless.xlsx": make_workbook([[None], ["x"]]),
        "junk.xlsx": make_workbook([["fin_tarifa"], ["1/5/2024"], ["45296"]]),
        "header.xlsx": make_workbook([["fin_tarifa"]]),
    }
    parsed = sheets.Sheets.staged(sheets.parse_file_rows(make_files_df(spark, files)))
    assert dict(
        collect_rows(parsed.files.select("path", F.substring_index("problem", ":", 1)))
    ) == {
        "empty.xlsx": "empty file",
        "text.xlsx": "broken workbook",
        "torn.xlsx": "broken workbook",
        "headless.xlsx": "no header",
        "junk.xlsx": "not a date",
        "header.xlsx": None,
    }
    assert parsed.lines.isEmpty()
