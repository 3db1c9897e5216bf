"""Join strategies for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from kilowatch.functions.columns import quoted_col
from kilowatch.session import get_size_setting
from kilowatch.workspace import materialize

_SLICES_PER_PARTITION = 4
_BITMAP_WORDS = 2**20
HASHED_BYTES = 32 * 1024 * 1024


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with unique keys. Supports inner, left, semi and anti joins.

    The table is broadcast if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise both sides are shuffled and hot keys are salted. The table is scanned twice, so materialize
    it if it is expensive to compute. Detecting hot keys also rescans ``rows``, unless ``sizes`` provides
    an approximate row ``count`` per key. Set ``hashed`` if no downstream step needs the shuffled rows
    sorted by join key; see `hint_shuffle_hash_if_small`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        joined = rows.join(F.broadcast(table), keys, how)
    else:
        joined = salted_join(
            bloom_prefilter(rows, table, keys) if how == "semi" else rows,
            table,
            keys,
            how,
            sizes,
            hashed,
        )
    added_columns = [name for name in joined.columns if name not in rows.columns]
    return joined.select(*map(quoted_col, rows.columns + added_columns))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's measured size is within the session's broadcast threshold."""
    threshold = get_size_setting(
        table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return threshold > 0 and _measure_size_bytes(table) <= threshold


def hint_shuffle_hash_if_small(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, which builds a hash table per partition and sorts neither side.

    A hash table cannot spill, so the hint is omitted above `HASHED_BYTES` per shuffle partition.
    """
    fits_in_memory = _measure_size_bytes(
        table
    ) <= HASHED_BYTES * get_shuffle_partitions(table.sparkSession)
    return table.hint("shuffle_hash") if fits_in_memory else table


def bloom_prefilter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Keep the ``rows`` that match ``table``, plus some false positives, without shuffling them.

    The table's keys are hashed into a fixed-size Bloom filter that can be broadcast regardless of
    cardinality. With ten million keys it still rejects six in seven unmatched rows.
    With ``how="anti"`` the rejected rows are returned instead.
    """
    key_hash = _key_hash(rows, keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = materialize(
        table.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (F.bit_get("_bits", bit_index) == 1),
        how,
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key of ``rows`` in proportion to its row count.

    A key is hot if it has more than ``1 / num_slices`` of the rows. There are at most ``num_slices`` hot
    keys, which bounds both the broadcast key list and the number of replicated table rows.
    """
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    key_hash = _key_hash(rows, keys)
    sizes = (
        rows.select(*map(quoted_col, keys), F.lit(1).alias("_rows"))
        if sizes is None
        else sizes.withColumnRenamed("count", "_rows")
    )
    key_counts = sizes.groupBy(key_hash.alias("_key_hash")).agg(
        F.sum("_rows").alias("count")
    )
    num_salts = F.ceil(
        F.col("count") * num_slices / key_counts.agg(F.sum("count")).scalar()
    )
    hot_keys = materialize(
        key_counts.select("_key_hash", num_salts.alias("_ways")).filter(
            F.col("_ways") > 1
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key_hash", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key_hash", "_ways")

    # Salting by partition ID distributes even identical rows and is deterministic across task retries.
    num_salts = F.coalesce("_ways", F.lit(1))
    left = add_salt(rows, F.pmod(F.spark_partition_id(), num_salts))
    right = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return left.join(
        hint_shuffle_hash_if_small(right) if hashed else right, [*keys, "_salt"], how
    ).drop("_salt")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys cast to their types in ``rows``, since equal numbers of different types hash differently."""
    return F.xxhash64(
        *[quoted_col(name).try_cast(dtype) for name, dtype in rows.select(*keys).dtypes]
    )


def _measure_size_bytes(table: DataFrame) -> int:
    row_bytes = sum((_value_bytes(field) for field in table.schema), F.lit(16))
    [(size_bytes,)] = table.agg(F.sum(row_bytes)).collect()
    return size_bytes or 0


def _value_bytes(field: StructField) -> Column:
    value = quoted_col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = F.to_json(value)
    elif not isinstance(field.dataType, StringType):
        return F.lit(16)
    return F.coalesce(F.octet_length(value), F.lit(0)) + 16
