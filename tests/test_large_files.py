"""Tests for files and directories too large for one task, and for Hadoop-only file systems. All files are synthetic."""

import bz2
import gzip
import io
import os
import random
import re
import tracemalloc
import zlib
from collections import deque

import pytest
from pyspark.sql import functions as F
from kilowatch.sources import (
    csv_files,
    filesystem,
    hadoop_files,
    shared_strings,
    sheets,
    stores,
)
from kilowatch.sources.bzip2_checksums import find_markers, find_incomplete_files
from kilowatch.sources.landing import COMPRESSIONS, LandingFolder
from kilowatch.sources.workbooks import Workbook, decode_workbooks
from tests.archives import BOM, make_csv, land, make_workbook, make_workbook_from_xml
from tests.compare import assert_same_rows, collect_rows
from tests.test_file_formats import (
    EDGE_CASE_VALUES,
    make_files_df,
    expected_lines,
    numbered_lines,
)

SPLIT_BYTES = 100_000


@pytest.fixture(scope="module")
def archive() -> bytes:
    """Build a CSV of about 0.5 MB with quoted text that resembles records and one field spanning several chunks."""
    rng = random.Random(3)
    rows = [["a", "b", "c"]] + [
        [
            f"{rng.getrandbits(64)}",
            *rng.choices([*EDGE_CASE_VALUES, 'x\n1,2,3\n"4",5,6\n'], k=2),
        ]
        for _ in range(8000)
    ]
    rows[4000][1] = "".join(f'{rng.getrandbits(32)},"b",c\n' for _ in range(12_000))
    return (BOM * 2).encode() + make_csv(rows) + b'\xd1,5" pipe,last'


def test_bzip2_file_is_split_across_tasks(spark, tmp_path, archive):
    land(tmp_path, {"big.csv.bz2": bz2.compress(archive, 1)})
    [chunks] = hadoop_files.store_file_chunks(
        spark, str(tmp_path), ["big.csv.bz2"], 20_000, SPLIT_BYTES
    )
    rows = chunks.orderBy("chunk").collect()
    assert len({row.chunk >> 32 for row in rows}) >= 5
    assert (
        "".join(row.text for row in rows)
        == archive.decode("utf-8-sig", "replace") + "\n"
    )


def test_compression_preserves_lines_and_corruption_fails_only_affected_file(
    spark, tmp_path, archive
):
    compressed = bz2.compress(archive, 1)
    unterminated = archive[:90_000].rpartition(b"\r\n")[0]
    multistream = b"".join(
        bz2.compress(archive[offset : offset + 70_001])
        for offset in range(0, len(archive), 70_001)
    )
    uncompressed_files = {
        "plain.csv": archive,
        "odd [1] {a}+%20 ñ/one.csv.bz2": archive,
        "streams.csv.bz2": archive,
        "_hidden.csv.bz2": unterminated,
        "cut in a cell.csv.bz2": archive + b',"cut\nshort',
        "zlib.csv.deflate": archive,
    }
    input_files = {
        path: bz2.compress(content, 1) if path.endswith(".bz2") else content
        for path, content in uncompressed_files.items()
    }
    corrupt_files = {
        "torn.csv.bz2": compressed[:-20_000],
        "flipped.csv.bz2": compressed[:50_000] + b"damage" + compressed[50_006:],
        "text.csv.deflate": b"a\n1",
    }
    land(
        tmp_path,
        input_files
        | corrupt_files
        | {"streams.csv.bz2": multistream, "zlib.csv.deflate": zlib.compress(archive)},
    )

    landing = LandingFolder(spark, str(tmp_path), 2 * SPLIT_BYTES, COMPRESSIONS)
    result = sheets.Sheets.staged(
        landing.read(landing.paths()), sheets.POSITIONAL_LAYOUT
    )
    assert dict(collect_rows(result.files.select("path", "problem"))) == dict.fromkeys(
        uncompressed_files
    ) | dict.fromkeys(corrupt_files, csv_files.CANNOT_OPEN_MESSAGE)
    assert_same_rows(
        numbered_lines(result.lines),
        [
            (*line[:3], [*line[3], None, None][:3])
            for line in expected_lines(uncompressed_files)
        ],
    )


def make_bzip2_numbers(count: int) -> bytes:
    return bz2.compress("".join(f"{i:09}\n" for i in range(count)).encode(), 1)


def corrupt_third_block_marker(compressed: bytes) -> bytes:
    corrupted = bytearray(compressed)
    corrupted[sorted(find_markers(compressed))[2][0] // 8 + 2] ^= 0xFF
    return bytes(corrupted)


@pytest.mark.parametrize("range_bytes", [37, 2**20])
def test_checksum_validation_flags_only_corrupt_bzip2_files(
    spark, tmp_path, range_bytes
):
    long_stream = make_bzip2_numbers(450_000)
    short_stream = make_bzip2_numbers(30_000)
    assert len(list(find_markers(long_stream))) > 34
    valid_files = {
        "long": long_stream,
        "streams": short_stream + bz2.compress(b"") + short_stream,
    }
    corrupt_files = {
        "mark": corrupt_third_block_marker(short_stream),
        "both marks": corrupt_third_block_marker(short_stream) * 2,
        "cut": short_stream[:-20],
        "cut inside": short_stream[:-20] + short_stream,
    }
    for content in corrupt_files.values():
        with pytest.raises((OSError, ValueError)):
            bz2.decompress(content)
    root = land(tmp_path, valid_files | corrupt_files)
    incomplete_files = find_incomplete_files(
        stores.list_files(spark, root), stores.create_store(spark, root), 4, range_bytes
    )
    assert_same_rows(incomplete_files, [(path,) for path in corrupt_files])


def test_unterminated_record_fails_only_affected_file(spark, tmp_path):
    max_record_bytes = 5000
    filler_rows = b"3,4\n" * 5000
    valid_files = {
        "longest.csv": b'a,b\n"' + b"x\n" * (max_record_bytes // 2 - 2) + b'",2\n3,4',
        "long line.csv": BOM.encode() + b"a" * (max_record_bytes - 2) + b",b\r\n1,2",
    }
    unterminated_files = {
        "quote.csv": (b'a,b\n1,2\n1,"2\n' + filler_rows, 2),
        "quote.csv.gz": (gzip.compress(b'a,b\n1,"2\n' + filler_rows), 1),
        "quote.csv.bz2": (
            bz2.compress(b'a,b\n1,"2\n' + filler_rows + bytes(range(35, 127))),
            1,
        ),
        "one too long.csv": (
            b'a,b\n"' + b"x\n" * (max_record_bytes // 2 - 2) + b'",23\n3,4',
            1,
        ),
        "no line feeds.csv": (BOM.encode() + filler_rows.replace(b"\n", b"\r"), 0),
        "no line feeds.csv.gz": (gzip.compress(filler_rows.replace(b"\n", b"\r")), 0),
    }
    root = land(
        tmp_path,
        valid_files
        | {path: content for path, (content, _) in unterminated_files.items()},
    )
    landing = LandingFolder(
        spark, root, 1000, COMPRESSIONS, record_bytes=max_record_bytes
    )
    result = sheets.Sheets.staged(
        landing.read(landing.paths()), sheets.POSITIONAL_LAYOUT
    )
    expected_errors = {
        path: csv_files.UNTERMINATED_RECORD_MESSAGE % (line_no, max_record_bytes)
        for path, (_, line_no) in unterminated_files.items()
    }
    assert (
        dict(collect_rows(result.files.select("path", "problem")))
        == dict.fromkeys(valid_files) | expected_errors
    )
    assert_same_rows(numbered_lines(result.lines), expected_lines(valid_files))


def test_chunk_reads_are_bounded_for_file_without_newlines(spark, tmp_path):
    blocks = spark.range(100).selectExpr(
        "'flat' AS path", "id AS block", "string(NULL) AS ending"
    )
    chunks = stores.read_chunks(
        blocks, land(tmp_path, {"flat": b"x" * 100_000}), 1000, 2000
    )
    assert collect_rows(
        chunks.select("chunk", F.length("content").alias("size")).filter("size > 0")
    ) == [(0, 3000)]


def test_only_chunk_boundaries_are_shuffled(spark, tmp_path, archive, capsys):
    landing = LandingFolder(spark, land(tmp_path, {"big.csv": archive}), SPLIT_BYTES)
    landing.read(landing.paths()).explain()
    assert not re.search(r"\bExchange", capsys.readouterr().out)


def test_decompresses_only_enabled_extensions(spark, tmp_path):
    landing = LandingFolder(
        spark,
        land(
            tmp_path, {"a.zst": "a\n1", "b.bz2": "a\n2", "c.gz": gzip.compress(b"a\n3")}
        ),
    )
    assert sorted(
        line[-1] for line in numbered_lines(landing.read(landing.paths()))
    ) == [["1"], ["2"], ["3"]]
    with pytest.raises(ValueError, match="not .rar"):
        LandingFolder(spark, str(tmp_path), compressed=[".rar"])


def test_reads_files_compressed_with_hadoop_codecs(spark, tmp_path):
    for codec in ("lz4", "snappy"):
        spark.range(1, numPartitions=1).select(F.lit(f"a\n{codec}")).write.text(
            str(tmp_path / codec), compression=codec
        )
    landing = LandingFolder(spark, str(tmp_path), compressed=COMPRESSIONS)
    assert sorted(
        line[-1] for line in numbered_lines(landing.read(landing.paths()))
    ) == [["lz4"], ["snappy"]]


def test_file_truncated_inside_hadoop_frame_is_unreadable(spark, tmp_path):
    # One line exceeds the codec buffer size, which produces a multi-frame block.
    lines = spark.range(20_000, numPartitions=1).selectExpr(
        "repeat(sha(string(id)), IF(id = 9000, 20000, 1))"
    )
    valid_files = {}
    for codec in ("lz4", "snappy", "deflate"):
        lines.write.text(str(tmp_path / codec), compression=codec)
        valid_files[f"whole.{codec}"] = next(
            (tmp_path / codec).glob("part-*")
        ).read_bytes()
    truncated_files = {
        path.replace("whole", "cut"): content[:-1000]
        for path, content in valid_files.items()
    }
    landing = LandingFolder(
        spark,
        land(tmp_path / "landing", valid_files | truncated_files),
        compressed=COMPRESSIONS,
    )
    result = sheets.Sheets.staged(
        landing.read(landing.paths()), sheets.POSITIONAL_LAYOUT
    )
    assert_same_rows(
        result.lines.groupBy("path").count(), [(path, 19_999) for path in valid_files]
    )
    assert dict(
        collect_rows(result.files.select("path", "problem").dropna())
    ) == dict.fromkeys(truncated_files, csv_files.CANNOT_OPEN_MESSAGE)


def test_listing_of_nested_feed_is_distributed_across_tasks(spark, tmp_path):
    input_files = {f"rates_hn/{i}/x.csv": "x" * (i % 7) for i in range(1000)} | {
        "rates_hn/" + "deep/" * 7 + "y.csv": "y",
        "top.csv": "",
    }
    root = land(tmp_path, input_files)
    assert_same_rows(
        stores.list_files(spark, root).select("path", "size_bytes"),
        [(path, len(text)) for path, text in input_files.items()],
    )

    store = stores.create_store(spark, root)
    feed_entry = spark.createDataFrame([("rates_hn", None, None)], stores.ENTRY_SCHEMA)
    partition_sizes = [
        row["count"]
        for row in stores.list_next_level(
            stores.list_next_level(feed_entry, store), store
        )
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 1001
        and max(partition_sizes) < 20 + 1500 / spark.sparkContext.defaultParallelism
    )


def test_hadoop_only_filesystem_returns_same_lines(spark, tmp_path, archive):
    session = spark.newSession()
    plain_files = {
        "bo/small [1].csv": b"a,b,c\n1,2,3",
        "bo/large.csv": archive,
        "hn/packed.csv.gz": b"a,b,c\n4,5,6",
        "hn/book.xlsx": b"a,b,c\n7,8,9",
    }
    binary_files = {
        "hn/packed.csv.gz": gzip.compress(plain_files["hn/packed.csv.gz"]),
        "hn/book.xlsx": make_workbook(["abc", "789"]),
    }
    land(
        tmp_path,
        plain_files | binary_files | {"hn/_hidden.csv": "a\n1", "hn/empty.csv": ""},
    )
    for feed in ("bo", "hn"):
        session.conf.set(
            f"fs.viewfs.mounttable.senders.link./landing/{feed}",
            (tmp_path / feed).as_uri(),
        )

    assert stores.create_store(session, "viewfs://senders/landing/bo").is_reachable
    assert not stores.create_store(session, "viewfs://senders/landing").is_reachable
    landing = LandingFolder(session, "viewfs://senders/landing", 4 * SPLIT_BYTES)
    result = sheets.Sheets.staged(
        landing.read(landing.paths()), sheets.POSITIONAL_LAYOUT
    )
    assert_same_rows(
        result.numbered_lines().select("path", "line_no", *sheets.POSITIONAL_LAYOUT),
        expected_lines(plain_files),
    )
    assert dict(collect_rows(result.files.select("path", "problem").dropna())) == {
        "hn/_hidden.csv": csv_files.CANNOT_OPEN_MESSAGE,
        "hn/empty.csv": "no header",
    }


def test_reads_secret_key_from_credential_provider(spark, tmp_path):
    # The key is a dummy value for this test.
    session = spark.newSession()
    session.conf.set(
        "hadoop.security.credential.provider.path",
        f"localjceks://file{tmp_path}/keys.jceks",
    )
    get_providers = (
        spark._jvm.org.apache.hadoop.security.alias.CredentialProviderFactory.getProviders
    )
    [provider] = get_providers(session._jsparkSession.sessionState().newHadoopConf())
    secret = spark.sparkContext._gateway.new_array(spark._jvm.char, 7)
    secret[:] = list("made-up")
    provider.createCredentialEntry("fs.s3a.secret.key", secret)
    provider.flush()
    assert filesystem.get_hadoop_setting(session, "fs.s3a.secret.key") == "made-up"
    assert filesystem.get_hadoop_setting(session, "fs.s3a.session.token") is None


def make_shared_strings_workbook(strings: list[str], rows: list[list]) -> bytes:
    """Build a workbook where each int in ``rows`` is a shared-string index and each str is a numeric value."""
    row_xml = [
        "".join(
            f'<c t="{"s" if isinstance(value, int) else "n"}"><v>{value}</v></c>'
            for value in row
        )
        for row in rows
    ]
    return make_workbook_from_xml(
        "".join(f"<row>{row}</row>" for row in row_xml),
        "".join(f"<si><t>{text}</t></si>" for text in strings),
    )


def test_shared_strings_join_matches_in_memory_lookup(spark):
    rng = random.Random(2)
    strings = ["pais", "NA", "", "N/A", "nota", *(f"texto {i} ñ" for i in range(5000))]
    data_rows = [
        [
            rng.choice([0, 1, 2, 3, "1.5", rng.randrange(len(strings))])
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(3000)
    ]
    files = make_files_df(
        spark,
        {
            "long.xlsx": make_shared_strings_workbook(
                strings, [[0, 2, 1, 4, 2], *data_rows]
            ),
            "header.xlsx": make_shared_strings_workbook(strings, [[4000]]),
            "headless.xlsx": make_shared_strings_workbook(strings, [[2], [0]]),
            "beyond.xlsx": make_shared_strings_workbook(
                strings, [[0], [0, len(strings)]]
            ),
            "negative.xlsx": make_shared_strings_workbook(strings, [[0], [-1]]),
            "inline.xlsx": make_workbook([["a"], ["b"]]),
            "empty.xlsx": b"",
            "text.xlsx": b"not a workbook",
        },
    )
    decoded = shared_strings.decode_workbooks_adaptive(files, 10), decode_workbooks(
        files
    )
    joined, in_memory = (
        sheets.Sheets.staged(
            sheets.parse_workbook_rows(chunks), sheets.POSITIONAL_LAYOUT
        )
        for chunks in decoded
    )
    assert 2000 < in_memory.lines.count() < 3000
    assert_same_rows(joined.lines, collect_rows(in_memory.lines))
    outcomes = [
        result.files.select(
            "path",
            F.coalesce(F.substring_index("problem", ":", 1), F.to_json("header")),
        )
        for result in (joined, in_memory)
    ]
    assert_same_rows(outcomes[0], collect_rows(outcomes[1]))


def test_task_memory_stays_bounded_as_string_table_grows():
    def measure_peak_bytes(string_count: int) -> int:
        workbook = Workbook(
            io.BytesIO(
                make_shared_strings_workbook(
                    [f"{i:0200}" for i in range(string_count)],
                    [[i] for i in range(0, string_count, 4)],
                )
            )
        )
        tracemalloc.start()
        try:
            deque(shared_strings.iter_unresolved_parts(workbook), 0)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(80_000) < 1.2 * measure_peak_bytes(10_000)
