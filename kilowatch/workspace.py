"""Store intermediate results in the shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kilowatch.sources.filesystem import delete_folder

_TEMP_FOLDERS: ContextVar[list[str]] = ContextVar("temporary_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured in ``spark.checkpoint.dir``.

    If it is unset, a local session falls back to a temporary folder. There is no such fallback on a
    cluster, since the executors could not access that folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not folder and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="kilowatch-"))
    return folder or sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new folder inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Use for aggregates read by several downstream steps."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (temp_folders := _TEMP_FOLDERS.get(None)) is not None:
        temp_folders.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def stage(
    df: DataFrame,
    options: Mapping[str, object] | None = None,
    read_session: SparkSession | None = None,
) -> DataFrame:
    """Stage ``df`` as Parquet and read it back. Prefer this to `materialize` for large data that is only partly read later.

    ``options`` are passed to the writer. The result belongs to ``read_session``, which defaults to the session of ``df``.
    """
    folder = make_scratch_path(df.sparkSession, "stage")
    _TEMP_FOLDERS.get([]).append(folder)
    df.write.options(**options or {}).parquet(folder)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that `materialize` and `stage` wrote inside this context.

    Use for steps that persist all needed results in their own outputs, especially streaming micro-batches.
    """
    token = _TEMP_FOLDERS.set(temp_folders := [])
    try:
        yield
    finally:
        _TEMP_FOLDERS.reset(token)
        for folder in temp_folders:
            delete_folder(spark, folder)
