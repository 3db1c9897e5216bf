"""Forecasting of a tariff's next energy price from its recent prices and its supplier's price drift."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.columns import sorted_median
from kilowatch.operators.joins import lookup
from kilowatch.operators.prices import get_priced_periods
from kilowatch.operators.tariffs import tariff_window
from kilowatch.workspace import materialize

_RECENT_PERIODS = 3
# Larger log-price changes between periods are treated as decimal point errors. Also caps forecast changes.
_MAX_CHANGE = math.log(3)
# Weight of the prior, in days of observations, when shrinking a feed's or supplier's drift estimate.
_PRIOR_DAYS = 365


def forecast_prices(lines: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the price of each tariff's first period starting on or after ``cutoff``, from earlier periods only.

    The forecast is the median of the last few prices, each extrapolated at the supplier's daily drift,
    so it is robust to a single outlier. ``actual`` and ``last_price`` are included for evaluation.
    """
    window = tariff_window("start_date")
    price_point = F.struct(
        F.col("start_date").alias("day"), F.log("precio_kwh").alias("level")
    )
    periods = get_priced_periods(lines).select(
        "line_id",
        "feed",
        F.struct("feed", "proveedor").alias("supplier"),
        "start_date",
        F.lag("precio_kwh").over(window).alias("last_price"),
        F.col("precio_kwh").alias("actual"),
        F.lag("start_date").over(window).alias("last_start"),
        F.collect_list(price_point)
        .over(window.rowsBetween(-_RECENT_PERIODS, -1))
        .alias("recent"),
    )
    eligible_periods = materialize(periods.filter(F.col("last_start") < cutoff))
    targets = lookup(
        eligible_periods.filter(F.col("start_date") >= cutoff),
        _estimate_drift_rates(eligible_periods, cutoff),
        "supplier",
    )

    def extrapolate(point: Column) -> Column:
        change = F.col("drift") * F.datediff("start_date", point["day"])
        return point["level"] + F.greatest(
            F.least(change, F.lit(_MAX_CHANGE)), F.lit(-_MAX_CHANGE)
        )

    predicted = F.exp(sorted_median(F.sort_array(F.transform("recent", extrapolate))))
    return targets.select(
        "line_id",
        "feed",
        "start_date",
        "last_price",
        "actual",
        predicted.alias("predicted"),
    )


def _estimate_drift_rates(periods: DataFrame, cutoff: date) -> DataFrame:
    """Estimate daily log-price drift, shrinking each supplier towards its feed and each feed towards the global rate."""
    change = F.log("actual") - F.log("last_price")
    is_usable = (F.col("start_date") < cutoff) & (F.abs(change) < _MAX_CHANGE)
    supplier_totals = materialize(
        periods.groupBy("feed", "supplier").agg(
            F.sum(F.when(is_usable, change).otherwise(0)).alias("change"),
            F.sum(
                F.when(is_usable, F.datediff("start_date", "last_start")).otherwise(0)
            ).alias("days"),
        )
    )

    def shrink_to_prior(change: Column, days: Column, prior: Column) -> Column:
        return (change + prior * _PRIOR_DAYS) / (days + _PRIOR_DAYS)

    [(global_drift,)] = supplier_totals.agg(
        shrink_to_prior(F.sum("change"), F.sum("days"), F.lit(0.0))
    ).collect()
    feed_drifts = supplier_totals.groupBy("feed").agg(
        shrink_to_prior(
            F.sum("change"), F.sum("days"), F.lit(global_drift or 0.0)
        ).alias("feed_drift")
    )
    drift = shrink_to_prior(F.col("change"), F.col("days"), F.col("feed_drift"))
    return materialize(
        lookup(supplier_totals, feed_drifts, "feed").select(
            "supplier", drift.alias("drift")
        )
    )
