"""Prediction of which feeds will trigger the expiry alert several weeks ahead.

Point-in-time snapshots of the archive are built one horizon apart, back to its first arrival. A logistic
regression is trained on each snapshot's features, labelled by whether the feed was stale in the next one.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.dates import parse_us_date
from kilowatch.models.logistic import fit_probability
from kilowatch.operators.tariffs import DROP_KEY, feed_window
from kilowatch.workspace import materialize


def predict_stale(lines: DataFrame, as_of: date, target: date) -> DataFrame:
    """Predict each feed's ``probability`` of being stale on ``target``, using data that arrived by ``as_of``.

    ``stale`` is the actual outcome, computed from all lines and included for evaluation.
    """
    horizon = (target - as_of).days
    if horizon <= 0:
        raise ValueError("The target must lie after the day of the prediction")
    first_arrival = lines.agg(F.min(F.to_date("arrived_at"))).first()[0] or as_of
    num_past_snapshots = max((as_of - first_arrival).days // horizon, 0)
    days = [
        as_of - timedelta(horizon * lag) for lag in range(num_past_snapshots, -2, -1)
    ]
    features = _build_features(horizon)
    states = _build_feed_states(lines, days).withColumns(
        {**features, "outcome": F.lead("stale").over(feed_window("day"))}
    )
    examples = materialize(states.select("feed", "day", "outcome", *features))
    probability = fit_probability(
        examples.filter(F.col("day") < as_of), list(features), F.col("outcome")
    )
    return examples.filter(F.col("day") == as_of).select(
        "feed", probability.alias("probability"), F.col("outcome").alias("stale")
    )


def _build_feed_states(lines: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build a snapshot of each feed as of each of ``days``, with its latest drop and delivery statistics to date."""
    end_dates = lines.select(
        *DROP_KEY, F.to_date("arrived_at").alias("arrival"), "fin_tarifa"
    ).distinct()
    loads = end_dates.groupBy(*DROP_KEY, "arrival").agg(
        F.min(parse_us_date("fin_tarifa")).alias("first_end")
    )
    snapshot_loads = loads.withColumn(
        "day",
        F.explode(F.filter(F.lit(list(days)), lambda day: day >= F.col("arrival"))),
    )
    drops = snapshot_loads.groupBy(*DROP_KEY, "day").agg(
        F.min("first_end").alias("first_end"), F.min("arrival").alias("arrival")
    )
    feeds = drops.groupBy("feed", "day").agg(
        F.max("drop_date").alias("last_drop"),
        F.max_by("first_end", "drop_date").alias("first_end"),
        F.try_divide(
            F.datediff(F.max("drop_date"), F.min("drop_date")), F.count("*") - 1
        ).alias("gap"),
        F.avg(_indicator(F.col("first_end") <= F.col("arrival"))).alias(
            "stale_on_arrival"
        ),
    )
    return feeds.withColumn(
        "stale", _indicator(F.col("first_end") <= F.col("day")) == 1
    )


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def _build_features(horizon: int) -> dict[str, Column]:
    """Build the feature expressions for a feed snapshot. Only trailing windows are used, to avoid leakage."""
    stale = _indicator(F.col("stale"))
    drop_interval = F.greatest(F.coalesce("gap", F.lit(horizon)), F.lit(1))
    intervals_since_drop = F.datediff("day", "last_drop") / drop_interval
    days_to_expiry = F.coalesce(F.datediff("first_end", "day"), F.lit(10 * horizon))
    expires_by_horizon = _indicator(days_to_expiry <= horizon)
    stale_rate = F.avg(stale).over(
        feed_window("day").rowsBetween(Window.unboundedPreceding, 0)
    )
    # Days from the next expected drop, at the average interval, to the earliest expiry.
    margin_days = F.coalesce(
        F.datediff("first_end", "last_drop") - drop_interval, F.lit(horizon)
    )
    return {
        "stale_now": stale,
        "stale_rate": stale_rate,
        "stale_lately": F.avg(stale).over(feed_window("day").rowsBetween(-2, 0)),
        "arrives_stale": F.col("stale_on_arrival"),
        "runs_out": expires_by_horizon,
        "runs_out_habitually": expires_by_horizon * stale_rate,
        "runs_out_silent": expires_by_horizon * _indicator(intervals_since_drop > 1.5),
        "runs_out_unrenewed": expires_by_horizon
        * _indicator(drop_interval - F.datediff("day", "last_drop") > horizon),
        "long_expired": _indicator(days_to_expiry < -2 * horizon),
        "margin": F.tanh(margin_days / horizon),
        "log_gap": F.log(drop_interval),
        "undated": _indicator(F.col("first_end").isNull()),
    }
