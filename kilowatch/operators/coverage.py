"""Approximate distinct counts of the tariffs in the archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.profile import TARIFF_KEY


def estimate_distinct_tariffs(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate monthly and cumulative distinct tariff counts with HyperLogLog sketches.

    Only one sketch per task and month is shuffled, and the cumulative count comes from their union. The
    default ``precision`` has a standard error of 0.8%.
    """
    # xxhash64 skips nulls, so include null flags to distinguish keys with nulls in different columns.
    key_hash = F.xxhash64(*TARIFF_KEY, *[F.isnull(name) for name in TARIFF_KEY])
    monthly_sketches = lines.groupBy(F.trunc("drop_date", "month").alias("month")).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg(key_hash, precision).alias("sketch"),
    )
    return monthly_sketches.select(
        "month",
        "line_count",
        F.hll_sketch_estimate("sketch").alias("month_tariffs"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(Window.orderBy("month"))
        ).alias("tariffs_to_date"),
    )
