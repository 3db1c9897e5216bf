"""Helpers for building document keys and preserving input columns through a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.columns import quoted_col

MAX_ID = 2**63 - 1
DOCUMENT_KEY = ["id", "version"]


def text_bytes(text_col: str) -> Column:
    """Return the text as UTF-8 bytes, so it reaches Python without being validated or decoded."""
    return F.coalesce(quoted_col(text_col).cast("string"), F.lit("")).cast("binary")


def document_key_columns(id_col: str, text_col: str) -> list[Column]:
    """Return the non-null ``id`` and ``version`` columns that form a document's composite key."""
    doc_id = F.coalesce(quoted_col(id_col).cast("long"), F.lit(MAX_ID))
    return [doc_id.alias("id"), F.xxhash64(text_bytes(text_col)).alias("version")]


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        *document_key_columns(id_col, text_col), text_bytes(text_col).alias("text")
    )


def wrap(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(F.struct("*").alias("row"), *columns)


def unwrap(wrapped_df: DataFrame, outputs: dict[str, Column]) -> DataFrame:
    """Restore the input columns and add ``outputs``, replacing same-named columns and appending the rest."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in wrapped_df.schema["row"].dataType.names
    }
    return wrapped_df.select(
        *(
            columns
            | {name.lower(): value.alias(name) for name, value in outputs.items()}
        ).values()
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, unless there are already at least that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )
