"""Temporary storage for large intermediate tables, deleted as soon as an operator is done with them."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kilowatch.sources.filesystem import delete_folder
from kilowatch.workspace import make_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A temporary directory under ``spark.checkpoint.dir`` that is deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = make_scratch_path(spark, purpose)
        self._tables = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        delete_folder(self._spark, self._folder)

    def stage(self, df: DataFrame) -> DataFrame:
        """Eagerly write ``df`` to Parquet and read it back. The result is valid until the ``with`` block exits."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        with eager_shuffle_cleanup(self._spark):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this block, delete each query's shuffle files when it finishes instead of waiting for garbage collection.

    Peak disk usage then depends on an operator's largest step rather than the sum of all its steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
