"""Detect missing blocks in bzip2 files without decompressing them.

A task reading a split locates blocks by their start markers and validates each against its own checksum.
A block that is missing or has a corrupt marker is silently skipped, and its lines are lost. Only the
end-of-stream checksum, which combines all of the stream's block checksums, reveals this. This module scans
the compressed bytes for markers in parallel, then combines the checksums that follow them in Spark.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.sources.stores import Store

# 48-bit block-start and end-of-stream markers. Each may start at any bit offset and is followed by a 32-bit checksum.
BLOCK_MARK = 0x314159265359
END_MARK = 0x177245385090
RANGE_BYTES = 16 * 2**20
_MARKER_SPAN_BYTES = 11
_MARKER_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("bit", pa.int64()),
        ("closes", pa.bool_()),
        ("checksum", pa.int64()),
    ]
)


def find_incomplete_files(
    files: DataFrame, store: Store, num_partitions: int, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return the ``path`` of each bzip2 file that has an unterminated stream or a stream checksum mismatch.

    ``files`` must have ``path`` and ``size_bytes`` columns. Compressed data matches a marker by chance about once
    per 17 TB, so false positives are possible. The format cannot reveal an entire stream missing between two others.
    """

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            try:
                with store.open(path) as file:
                    data = file.read_at(
                        range_bytes + _MARKER_SPAN_BYTES, min(start, file.size())
                    )
            except (FileNotFoundError, PermissionError):
                continue
            if marker_rows := [
                (path, 8 * start + bit_offset, *rest)
                for bit_offset, *rest in find_markers(data)
                if bit_offset < 8 * range_bytes
            ]:
                yield pa.record_batch(
                    list(map(list, zip(*marker_rows))), schema=_MARKER_SCHEMA
                )

    ranges = files.select(
        "path",
        F.explode(F.sequence(F.lit(0), "size_bytes", F.lit(range_bytes))).alias(
            "start"
        ),
    )
    markers = ranges.repartition(num_partitions, "path", "start").mapInArrow(
        scan_ranges, "path string, bit long, closes boolean, checksum long"
    )
    offset_desc_window = Window.partitionBy("path").orderBy(F.desc("bit"))
    ranked_markers = markers.withColumn(
        "place", F.row_number().over(offset_desc_window)
    )
    with_stream_id = ranked_markers.withColumn(
        "stream",
        F.max(F.when(F.col("closes"), F.col("place"))).over(offset_desc_window),
    )
    # A block's checksum is rotated left by one bit for each later block in its stream.
    with_rotation_count = with_stream_id.withColumn(
        "turns", F.greatest(F.col("place") - F.col("stream") - 1, F.lit(0)) % 32
    )
    rotated_checksum = F.expr(
        "(shiftleft(checksum, turns) | shiftright(checksum, 32 - turns)) & 4294967295"
    )
    streams = with_rotation_count.groupBy("path", "stream").agg(
        F.bit_xor(rotated_checksum).alias("difference")
    )
    return (
        streams.filter(F.col("stream").isNull() | (F.col("difference") != 0))
        .select("path")
        .distinct()
    )


def find_markers(data: bytes) -> Iterator[tuple[int, bool, int]]:
    """Yield each marker's bit offset, end-of-stream flag and checksum, searching by the five whole bytes it covers."""
    for marker in (BLOCK_MARK, END_MARK):
        for shift in range(8):
            pattern = (marker << 8 - shift).to_bytes(7)[1:6]
            pos = 0
            while (pos := data.find(pattern, pos + 1)) > 0:
                bits = (
                    int.from_bytes(
                        data[pos - 1 : pos - 1 + _MARKER_SPAN_BYTES].ljust(
                            _MARKER_SPAN_BYTES, b"\0"
                        )
                    )
                    >> 8 - shift
                )
                candidate, checksum = divmod(bits % 2**80, 2**32)
                if candidate == marker:
                    yield 8 * (pos - 1) + shift, marker == END_MARK, checksum


# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
