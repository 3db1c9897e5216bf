"""Validate drops so that an incomplete one cannot replace a feed's tariff list and suppress its alert."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.dates import parse_us_date
from kilowatch.operators.tariffs import DROP_KEY, feed_window
from kilowatch.profile import TARIFF_KEY

ACCEPTED = "accepted"


def validate_drops(lines: DataFrame) -> DataFrame:
    """Return each drop's ``line_count``, ``tariff_count``, ``verdict`` and the resulting ``serving_date``.

    A drop is ``dateless`` if fewer than half its lines have an end date. Otherwise it is ``short`` if it
    has fewer than half as many tariffs as the feed's last accepted drop. A held drop is never a baseline
    for later ones, so each feed's drops (at most one per day) are evaluated sequentially in date order.
    """
    tariffs = lines.groupBy(*TARIFF_KEY, "drop_date").agg(
        F.count("*").alias("lines"), F.count(parse_us_date("fin_tarifa")).alias("dated")
    )
    drops = tariffs.groupBy(*DROP_KEY).agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("tariff_count"),
        (2 * F.sum("dated") < F.sum("lines")).alias("dateless"),
    )
    feeds = drops.groupBy("feed").agg(
        F.sort_array(F.collect_list(F.struct(*drops.columns[1:]))).alias("drops")
    )

    def append_if_valid(accepted: Column, drop: Column) -> Column:
        baseline_count = F.coalesce(
            F.try_element_at(accepted, F.lit(-1))["tariff_count"], F.lit(0)
        )
        return F.when(
            drop["dateless"] | (2 * drop["tariff_count"] < baseline_count), accepted
        ).otherwise(F.array_append(accepted, drop))

    validated_feeds = feeds.withColumn(
        "accepted_days",
        F.aggregate("drops", F.slice("drops", 1, 0), append_if_valid)["drop_date"],
    )
    is_accepted = F.array_contains("accepted_days", F.col("drop_date"))
    verdict = (
        F.when(is_accepted, ACCEPTED)
        .when(F.col("dateless"), "dateless")
        .otherwise("short")
    )
    validated_drops = validated_feeds.select(
        "feed", "accepted_days", F.inline("drops")
    ).select(*DROP_KEY, "line_count", "tariff_count", verdict.alias("verdict"))
    return validated_drops.withColumn(
        "serving_date",
        F.max(F.when(F.col("verdict") == ACCEPTED, F.col("drop_date"))).over(
            feed_window()
        ),
    )


def get_feed_statuses(report: DataFrame) -> DataFrame:
    """Return each feed's latest drop and ``status``: ``held``, ``out_of_date`` or ``up_to_date``.

    ``report`` is the output of `validate_drops` with each drop's ``expired_lines``. A feed whose latest
    drop is held is never up to date, even if the tariff list it still serves has not expired.
    """
    latest_drop = F.max(F.struct("drop_date", "verdict", "serving_date")).alias(
        "newest"
    )
    feeds = (
        report.groupBy("feed")
        .agg(latest_drop, F.sum("expired_lines").alias("expired_lines"))
        .select("feed", "newest.*", "expired_lines")
    )
    status = F.when(F.col("verdict") != ACCEPTED, "held").when(
        F.col("expired_lines") > 0, "out_of_date"
    )
    return feeds.withColumn("status", status.otherwise("up_to_date"))
