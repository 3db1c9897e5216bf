"""Sort and partition rows for storage so that date filters can skip most files."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.columns import quoted_col
from kilowatch.operators.joins import lookup
from kilowatch.workspace import materialize

_MAX_DAY_SENTINEL = 2**31 - 1


def in_even_runs(
    rows: DataFrame,
    day: str,
    get_num_partitions: Callable[[int], int],
    lot: Column,
    then_by: Sequence[str] = (),
) -> tuple[DataFrame, int]:
    """Sort rows by ``day``, nulls last, into balanced partitions and return them with the row count.

    ``get_num_partitions`` maps the row count to the number of partitions.

    Range partitioning would be skewed: it keeps equal values together, and a third of all tariffs may be
    open-ended. Instead, cumulative row counts give each date a range of positions in the global order.
    ``lot`` is the salt that places a row within that range: a hash that varies by row and is stable across
    task retries. A skewed date can then span as many partitions as it needs, with one shuffle and no sampling.
    """
    epoch_day = F.coalesce(
        F.unix_date(quoted_col(day)), F.lit(_MAX_DAY_SENTINEL)
    ).alias("day")
    # A single-partition window is safe because there are fewer than four million possible dates.
    offset = F.sum("count").over(Window.orderBy("day")) - F.col("count")
    daily_counts = materialize(
        rows.groupBy(epoch_day).count().withColumn("before", offset)
    )
    row_count = daily_counts.agg(F.sum("count")).first()[0] or 0
    num_partitions = get_num_partitions(row_count)

    salted = lookup(
        rows.select(F.struct("*").alias("row"), epoch_day, lot.alias("lot")),
        daily_counts,
        "day",
        sizes=daily_counts,
    )
    partition_id = F.expr(
        f"int((before + pmod(lot, count)) * {num_partitions} DIV {max(row_count, 1)})"
    )
    ordered = salted.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "day", *(F.col("row")[name] for name in then_by)
    )
    return ordered.select("row.*"), row_count
