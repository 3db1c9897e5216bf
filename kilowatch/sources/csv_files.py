"""Parse CSV files that each have their own header.

Spark's CSV source aligns columns across files by position and cannot split files with multiline
cells. Here any number of files are read in one scan and parsed into records and cells with column
expressions. Large files are split into chunks of lines, and quote state is propagated from one chunk
to the next. Only the records at chunk boundaries are shuffled for reassembly.
"""

import codecs

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatch.functions.columns import ColumnOrName, with_columns_once
from kilowatch.operators.joins import lookup, get_shuffle_partitions
from kilowatch.workspace import materialize, stage

SPLIT_BYTES = 16 * 1024 * 1024
MAX_RECORD_BYTES = 4 * SPLIT_BYTES
LINES_PER_PIECE = 25_000
CANNOT_OPEN_MESSAGE = "the file cannot be opened"
UNTERMINATED_RECORD_MESSAGE = (
    "line %d does not end within %d bytes: a closing quote or the line ends are missing"
)
# Writer options for very large rows. By default, Parquet buffers 100 rows before its first size check.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_BOM = r"\x{FEFF}"
# A quote starts a quoted cell only as the cell's first character; elsewhere it is a literal.
_QUOTED = r'"((?:[^"]++|"")*+)'
_CELL = rf'(?:{_QUOTED}"?)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
# Fast path: most lines contain no quotes and can be matched whole instead of cell by cell.
_PLAIN_LINE = r'[^"\r\n]++(?=\r?\n)'
_RECORD = rf"(?!\r?\n|\r?\z)(?:{_PLAIN_LINE}|{_CELL}(?:,{_CELL})*+)"
_ENDS_IN_QUOTES = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,\n]*+[,\n])*+{_QUOTED}\z'


def parse_whole_files(files_df: DataFrame) -> DataFrame:
    """Parse rows of ``path`` and ``content`` into ``header``, ``first_row`` and ``records``.

    Null content is reported in the ``problem`` column.
    """
    records_df = files_df.select(
        "path",
        _extract_records(_decode_text(F.col("content"), F.lit(True))).alias("records"),
    )
    problem = F.when(F.col("records").isNull(), CANNOT_OPEN_MESSAGE).alias("problem")
    return records_df.select(
        "path",
        cells(F.get("records", 0)).alias("header"),
        problem,
        F.lit(0).alias("first_row"),
        "records",
    )


def parse_archived_files(
    files_df: DataFrame,
    split_bytes: int = SPLIT_BYTES,
    lines_per_piece: int = LINES_PER_PIECE,
) -> DataFrame:
    """Parse files like `parse_whole_files`, repartitioning the records of large files across tasks.

    A file stored as a single value is read by a single task, so that task only splits it into records.
    """
    is_large = F.length("content") > split_bytes
    batch_offsets = F.sequence(
        F.lit(0), F.greatest(F.size("records") - 1, F.lit(0)), F.lit(lines_per_piece)
    )

    def slice_batch(offset: Column) -> Column:
        return F.struct(
            offset.alias("first_row"),
            F.slice("records", offset + 1, lines_per_piece).alias("records"),
        )

    batches_df = parse_whole_files(files_df.filter(is_large)).select(
        "path", "header", "problem", F.inline(F.transform(batch_offsets, slice_batch))
    )
    repartitioned_df = batches_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "path", "first_row"
    )
    return parse_whole_files(files_df.filter(~is_large)).unionByName(repartitioned_df)


def store_chunks(chunks_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Stage chunks for `parse_chunked_files` in the given session.

    Each input row has a ``path``, an increasing ``chunk`` number and complete lines as ``content``.
    The added ``opens`` and ``stays`` flags indicate whether a chunk ends inside quotes when it starts
    outside or inside them, respectively.
    """
    decoded_df = chunks_df.select(
        "path",
        "chunk",
        _decode_text(F.col("content"), F.col("chunk") == 0).alias("text"),
    )
    # Only lines containing a quote can change the quote state.
    lines_with_quotes = F.array_join(
        F.regexp_extract_all("text", F.lit(r'(?dm)^[^"\n]*+"[^\n]*+\n?'), 0), ""
    )
    flagged_df = decoded_df.withColumn("with_quotes", lines_with_quotes).withColumns(
        {
            "opens": F.col("with_quotes").rlike(_ENDS_IN_QUOTES),
            "stays": F.concat(F.lit('"'), "with_quotes").rlike(_ENDS_IN_QUOTES),
        }
    )
    return stage(flagged_df.drop("with_quotes"), SMALL_ROW_GROUP_OPTIONS, spark)


def get_final_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Return one row per staged ``path``, with ``ends_inside`` true if the file ends inside a quoted cell."""
    return (
        _with_quote_states(chunks_df)
        .groupBy("path")
        .agg(F.max_by("ends_inside", "chunk").alias("ends_inside"))
    )


def parse_chunked_files(
    chunks_df: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Parse the output of `store_chunks` like `parse_whole_files`, returning multiple record batches per file.

    A quote is prepended to any chunk that starts inside quotes, so cell text is never mistaken for a
    record. No task holds more than one chunk or record at a time. An unclosed quote would turn the
    rest of the file into a single record, so record sizes are checked before reassembly, and one exceeding
    ``max_record_bytes`` is reported as the file's ``problem``. The header counts as line 0.
    """
    chunk_window = Window.partitionBy("path").orderBy("chunk")
    starts_in_quotes = F.col("starts_inside")
    record_count = F.array_size("records")
    quote_states_df = _with_quote_states(chunks_df).select(
        "path",
        "chunk",
        F.lag("ends_inside", 1, False).over(chunk_window).alias("starts_inside"),
    )

    def with_records(metadata_df: DataFrame) -> DataFrame:
        records = _extract_records(
            F.when(starts_in_quotes, F.concat(F.lit('"'), "text")).otherwise(
                F.col("text")
            )
        )
        return with_columns_once(
            lookup(chunks_df, metadata_df, ["path", "chunk"]), {"records": records}
        )

    summaries_df = with_records(materialize(quote_states_df)).select(
        "path",
        "chunk",
        starts_in_quotes,
        F.coalesce(record_count - starts_in_quotes.cast("int"), F.lit(0)).alias(
            "begun"
        ),
        F.substr(F.get("records", 0), starts_in_quotes.cast("int") + 1).alias(
            "opening"
        ),
        F.when(record_count > 1, F.get("records", record_count - 1)).alias("closing"),
    )
    summaries_df = materialize(summaries_df)
    row_ranges_df, errors_df = _assign_row_ranges(summaries_df, max_record_bytes)

    fragments_df = _get_boundary_fragments(
        lookup(summaries_df, row_ranges_df.drop("starts_inside"), ["path", "chunk"])
    )
    boundary_df = materialize(
        fragments_df.groupBy("path", F.col("row").alias("first_row")).agg(
            F.array(_concat_ordered("chunk", F.col("part"))).alias("records")
        )
    )
    interior_df = with_records(row_ranges_df).select(
        "path",
        (F.col("first_row") + 1).alias("first_row"),
        F.slice("records", 2, F.greatest(record_count - 2, F.lit(0))).alias("records"),
    )
    headers_df = boundary_df.filter(F.col("first_row") == 0).select(
        "path", cells(F.get("records", 0)).alias("header")
    )
    problem = F.when(F.col("records").isNull(), CANNOT_OPEN_MESSAGE).alias("problem")
    batches_df = lookup(
        interior_df.unionByName(boundary_df), headers_df, "path", "left"
    ).select("path", "header", problem, "first_row", "records")
    return batches_df.unionByName(errors_df, allowMissingColumns=True)


def cells(record: ColumnOrName) -> Column:
    """Split a record into cells. Empty cells become null; all other text is preserved."""
    return F.transform(cell_texts(record), lambda text: F.when(text != "", text))


def cell_texts(record: ColumnOrName) -> Column:
    """Split a record like `cells`, but keep empty cells as empty strings."""

    def unquote_cell(cell: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(cell, rf'^{_QUOTED}"?', "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    parsed_cells = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1),
        unquote_cell,
    )
    return F.when(F.contains(record, F.lit('"')), parsed_cells).otherwise(
        F.split(record, ",")
    )


def to_record(values: ColumnOrName) -> Column:
    """Serialize an array of cells as a newline-terminated CSV record. The inverse of `cells`."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(rf'[",\r\n{_BOM}]'), quoted).otherwise(cell)

    # Quote a record's only cell if it is empty, since readers skip blank lines.
    line = F.nullif(
        F.array_join(F.transform(values, quote_if_needed), ",", ""), F.lit("")
    )
    return F.concat(F.coalesce(line, F.lit('""')), F.lit("\n"))


def _decode_text(content: Column, is_file_start: Column) -> Column:
    """Decode bytes as UTF-8, stripping a byte-order mark only at the start of the file."""
    has_bom = is_file_start & F.startswith(content, F.lit(codecs.BOM_UTF8))
    return F.make_valid_utf8(
        F.when(has_bom, F.substr(content, F.lit(len(codecs.BOM_UTF8) + 1)))
        .otherwise(content)
        .cast("string")
    )


def _extract_records(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def _assign_row_ranges(
    summaries_df: DataFrame, max_record_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``first_row`` and ``last_row`` per chunk of the valid files, and a ``problem`` per file with an oversized record.

    A single task computes each file's running count, so it receives only the sizes of the boundary fragments.
    """
    running_count = F.sum("begun").over(Window.partitionBy("path").orderBy("chunk"))
    sizes_df = summaries_df.withColumns(
        {column: F.octet_length(column) for column in ("opening", "closing")}
    )
    row_ranges_df = materialize(
        sizes_df.withColumns(
            {
                "first_row": running_count
                - F.col("begun")
                - F.col("starts_inside").cast("int"),
                "last_row": running_count - 1,
            }
        )
    )
    oversized_df = (
        _get_boundary_fragments(row_ranges_df)
        .groupBy("path", "row")
        .agg(F.sum("part").alias("size"))
        .filter(F.col("size") > max_record_bytes)
    )
    problem = F.format_string(
        UNTERMINATED_RECORD_MESSAGE, F.min("row"), F.lit(max_record_bytes)
    ).alias("problem")
    errors_df = materialize(
        oversized_df.groupBy("path").agg(problem, F.lit(0).alias("first_row"))
    )
    valid_df = (
        row_ranges_df
        if errors_df.isEmpty()
        else materialize(row_ranges_df.join(errors_df, "path", "anti"))
    )
    return (
        valid_df.select("path", "chunk", "starts_inside", "first_row", "last_row"),
        errors_df,
    )


def _get_boundary_fragments(row_ranges_df: DataFrame) -> DataFrame:
    """Unpivot each chunk's ``opening`` and ``closing`` fragments into ``row`` and ``part`` columns."""
    return row_ranges_df.select(
        "path",
        "chunk",
        F.expr("stack(2, first_row, opening, last_row, closing) AS (row, part)"),
    ).dropna(subset="part")


def _concat_ordered(order_by: str, text: Column) -> Column:
    parts = F.collect_list(
        F.when(text.isNotNull(), F.struct(order_by, text.alias("text")))
    )
    return F.array_join(F.sort_array(parts)["text"], "")


def _with_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Add ``ends_inside``, which is true for chunks that end inside quotes.

    If ``opens`` equals ``stays``, the chunk alone determines the state; otherwise it toggles or preserves the previous state.
    """
    chunk_window = Window.partitionBy("path").orderBy("chunk")
    toggle_parity = (
        F.count_if(F.col("opens") & ~F.col("stays")).over(chunk_window) % 2 == 1
    )
    flags_df = chunks_df.drop("text").withColumn("flipped", toggle_parity)
    base_state = F.when(
        F.col("opens") == F.col("stays"), F.col("opens") != F.col("flipped")
    )
    return flags_df.withColumn(
        "ends_inside",
        F.coalesce(
            F.last(base_state, ignorenulls=True).over(chunk_window), F.lit(False)
        )
        != F.col("flipped"),
    )
