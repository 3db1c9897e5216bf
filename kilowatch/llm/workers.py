"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batch slices."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kilowatch.sources.filesystem import write_bytes
from kilowatch.workspace import make_scratch_path

SLICE_BYTES = 2 * 2**20
Columns = Mapping[str, object]

_SHIPPED_APPLICATIONS = WeakSet()
_CODEC = pa.Codec("zstd", 1)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so they do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc in _SHIPPED_APPLICATIONS or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    path = make_scratch_path(spark, package_dir.name) + ".zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _SHIPPED_APPLICATIONS.add(sc)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        if "text" not in batch.schema.names:
            boundaries = np.array([0, len(batch)])
        else:
            row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 16
            boundaries = np.append(
                np.flatnonzero(
                    np.diff(
                        (np.cumsum(row_sizes) - row_sizes) // target_bytes, prepend=-1
                    )
                ),
                len(batch),
            )
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            if end > start:
                yield batch.slice(start, end - start)
                # Arrow's allocator would otherwise retain the slice's working memory for the worker's lifetime.
                pa.default_memory_pool().release_unused()


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``rows``. It may return any number of rows, as a mapping of columns."""
    return map_batches(
        rows, lambda batches: map(func, slice_batches(batches, target_bytes)), schema
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    arrow_schema = _prepare_arrow_schema(rows, schema)
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    rows: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns a mapping of column names to values.

    Each group is loaded fully into memory, so the caller must bound its size.
    """
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def apply(group):
        return pa.table(_to_record_batch(func(group), arrow_schema))

    return rows.groupBy(*keys).applyInArrow(apply, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each pair of groups, as in `map_groups`."""
    arrow_schema = _prepare_arrow_schema(left, schema)

    def apply(left_group, right_group):
        return pa.table(_to_record_batch(func(left_group, right_group), arrow_schema))

    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(apply, schema)


def with_computed_columns(
    rows: DataFrame,
    inputs: Mapping[str, Column],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to slices of ``inputs``.

    Only the inputs are serialized to Python. The UDF is marked as nondeterministic because Catalyst
    would otherwise evaluate it a second time for a filter on its result.
    """
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def apply(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, structs), target_bytes
        ):
            yield _to_record_batch(func(batch), arrow_schema).to_struct_array()

    udf = F.arrow_udf(apply, schema).asNondeterministic()
    result_col = "_" * max(map(len, rows.columns)) + "result"
    with_result = rows.withColumn(
        result_col,
        udf(F.struct(*[value.alias(name) for name, value in inputs.items()])),
    )
    return with_result.withColumns(
        {name: F.col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return table[name].to_numpy(zero_copy_only=False)


def flatten_list_column(
    table: pa.Table | pa.RecordBatch, name: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the list length of each row."""
    lengths = (
        pc.list_value_length(table[name]).fill_null(0).to_numpy(zero_copy_only=False)
    )
    return pc.list_flatten(table[name]).to_numpy(zero_copy_only=False), lengths.astype(
        np.int64
    )


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_rows(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch into one compressed value, which is much cheaper to shuffle than individual rows."""
    return _compress(batch.serialize())


def unpack_rows(packed: bytes, schema: pa.Schema) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(_decompress(packed), schema)


def pack_integers(values: np.ndarray) -> bytes:
    """Compress unsigned 64-bit integers, transposed into byte planes so that small values compress well."""
    return _compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack_integers(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(_decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<u8")
        .ravel()
    )


def _compress(data: bytes | pa.Buffer) -> bytes:
    return len(data).to_bytes(8, "little") + _CODEC.compress(data, asbytes=True)


def _decompress(packed: bytes) -> pa.Buffer:
    return _CODEC.decompress(
        memoryview(packed)[8:], int.from_bytes(packed[:8], "little")
    )


def _prepare_arrow_schema(rows: DataFrame, schema: str) -> pa.Schema:
    ship_package(rows.sparkSession)
    use_large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def build_array(field: pa.Field) -> pa.Array:
        values = columns[field.name] if columns else []
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if isinstance(values, np.ndarray):
            values = pa.array(values)
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    return pa.RecordBatch.from_arrays(
        [build_array(field) for field in schema], schema=schema
    )
