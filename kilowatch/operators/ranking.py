"""Per-group maximum, top-N and median operators that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.columns import ColumnOrName
from kilowatch.operators.joins import lookup, get_shuffle_partitions
from kilowatch.workspace import materialize

_DIGITS_PER_PASS = 5


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimized for sort-based aggregation on wide string keys.

    Prepending a hash of the keys lets the sort compare numbers instead of strings. The keys remain
    in the grouping, so hash collisions cannot merge groups.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)
        .agg(*aggregates)
        .drop("_key_hash")
    )


def max_per_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the maximum tuple of ``columns`` per group, compared left to right with nulls lowest."""
    return aggregate_by(df, keys, F.max(F.struct(*columns)).alias("_best")).select(
        *keys, "_best.*"
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order_by``, numbered from 1 in ``rank_column``.

    The last sort expression must be unique within a group. Its hash is used to salt the groups, so
    only the top rows of each salt bucket are shuffled to one task for the final ranking.
    """
    salt = F.pmod(
        F.xxhash64(order_by[-1]), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    for partition_keys in ([*keys, salt], keys):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        df = df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)
    return df


def compute_median_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    digits: int,
    few_groups: bool = False,
) -> DataFrame:
    """Compute the exact ``lower`` and ``upper`` median per group for integers from 0 to 10**digits.

    Both are found by radix selection. Each pass builds a histogram of the next five digits of the
    remaining candidates, so no window partition exceeds 100,000 rows regardless of group size.
    Set ``few_groups`` only if the keys are guaranteed to have low cardinality: intermediate results
    are then broadcast without a size check.
    """
    value_counts = materialize(df.groupBy(*keys, value_column).count())
    candidates = value_counts.withColumn(
        "side", F.explode(F.array(F.lit("lower"), F.lit("upper")))
    )
    window = Window.partitionBy(*keys, "side")
    total = F.sum("count").over(window)
    median_rank = F.floor(
        (total + F.when(F.col("side") == "lower", 1).otherwise(2)) / 2
    )

    median_buckets = None
    for shift in reversed(range(0, digits, _DIGITS_PER_PASS)):
        if median_buckets is None:
            remaining, target_rank = candidates, median_rank
        else:
            prefixed = candidates.withColumn(
                "leading",
                F.expr(f"{value_column} div {10 ** (shift + _DIGITS_PER_PASS)}"),
            )
            join_keys = [*keys, "side", "leading"]
            remaining = (
                prefixed.join(F.broadcast(median_buckets), join_keys)
                if few_groups
                else lookup(prefixed, median_buckets, join_keys)
            )
            target_rank = F.col("rank")
        group_keys = [*keys, "side"] + ([] if median_buckets is None else ["rank"])
        histogram = remaining.groupBy(
            *group_keys, F.expr(f"{value_column} div {10 ** shift}").alias("leading")
        ).agg(F.sum("count").alias("count"))
        preceding_count = F.sum("count").over(window.orderBy("leading")) - F.col(
            "count"
        )
        ranked = histogram.withColumn("rank", target_rank - preceding_count)
        median_buckets = materialize(
            ranked.filter(F.col("rank").between(1, F.col("count"))).drop("count")
        )

    bounds = [
        F.max(F.when(F.col("side") == side, F.col("leading"))).alias(side)
        for side in ("lower", "upper")
    ]
    return median_buckets.groupBy(*keys).agg(*bounds)
