"""Freshness checks and alerts for expired tariffs.

A tariff is expired on and after its end date. One without a parseable end date never expires;
it is counted as undated so that it is still reported.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.columns import ColumnOrName, as_column, quoted_col
from kilowatch.functions.dates import ISO_FORMAT, parse_us_date
from kilowatch.functions.names import country_code
from kilowatch.operators.conform import with_short_name
from kilowatch.operators.ranking import top_n_per_group
from kilowatch.operators.tariffs import DROP_KEY, feed_window, with_end_date
from kilowatch.profile import TARIFF_KEY
from kilowatch.workspace import materialize

STALE, FRESH = 200, 204
ALERT_SIZE = 1000
_ALERT_FIELDS = ("line_id", *TARIFF_KEY[1:], "end_date")


def filter_expired(df: DataFrame, end_col: str, as_of: date) -> DataFrame:
    return df.filter(F.col(end_col) <= as_of)


def expiry_counts(
    end_col: ColumnOrName, as_of: date, weight: Column | None = None
) -> list[Column]:
    """Return optionally weighted aggregates for ``line_count``, ``expired_count`` and ``undated_count``."""
    end_col = as_column(end_col)
    conditions = {
        "line_count": F.lit(True),
        "expired_count": end_col <= as_of,
        "undated_count": end_col.isNull(),
    }
    weight = F.lit(1) if weight is None else weight
    return [
        F.coalesce(F.sum(F.when(condition, weight)), F.lit(0)).alias(name)
        for name, condition in conditions.items()
    ]


def status_code(expired_count: ColumnOrName = "expired_count") -> Column:
    return (
        F.when(as_column(expired_count) > 0, STALE)
        .otherwise(FRESH)
        .alias("status_code")
    )


def message() -> Column:
    return (
        F.when(F.col("status_code") == STALE, "OUT OF DATE")
        .otherwise("UP TO DATE")
        .alias("msg")
    )


def alert_payload(results: ColumnOrName) -> Column:
    """Serialise an alert to JSON, including null fields. The schema is the same for every status."""
    body = F.struct(
        message().alias("Msg"),
        F.col("status_code").alias("statusCode"),
        as_column(results).alias("results"),
    )
    return F.to_json(
        body, {"ignoreNullFields": "false", "dateFormat": ISO_FORMAT}
    ).alias("payload")


def verdict(df: DataFrame, end_col: str, as_of: date) -> DataFrame:
    """Return one row of expiry counts, even for empty input, with status 200 if any line expired, else 204."""
    return with_status(df.agg(*expiry_counts(end_col, as_of)), as_of)


def with_status(counts: DataFrame, as_of: date) -> DataFrame:
    return counts.select(F.lit(as_of).alias("as_of"), status_code(), "*")


def build_alert_results(
    expired_rows: DataFrame, end_col: str, limit: int = ALERT_SIZE
) -> DataFrame:
    """Collect the ``limit`` longest-expired rows into one ``results`` array, breaking ties by row content."""
    keyed = expired_rows.select(
        quoted_col(end_col).alias("end"), F.struct("*").alias("line")
    )
    longest_expired = keyed.orderBy("end", "line").limit(limit)
    return longest_expired.agg(
        F.sort_array(F.collect_list(F.struct("end", "line")))["line"].alias("results")
    )


def get_longest_expired(
    current_lines: DataFrame, as_of: date, limit: int = ALERT_SIZE
) -> DataFrame:
    """Return the ``limit`` longest-expired lines, each with its rank and the exact total expired count."""
    expired_lines = materialize(
        filter_expired(with_end_date(current_lines), "end_date", as_of).select(
            "line_id", *TARIFF_KEY, "end_date"
        )
    )
    position = F.row_number().over(Window.orderBy("end_date", "line_id"))
    return (
        expired_lines.orderBy("end_date", "line_id")
        .limit(limit)
        .select(
            position.alias("position"),
            "*",
            F.lit(expired_lines.count()).cast("long").alias("expired_count"),
        )
    )


def build_feed_alerts(
    current_lines: DataFrame, as_of: date, limit: int = ALERT_SIZE
) -> DataFrame:
    """Build one alert per stale feed, with its exact expired count and ``limit`` longest-expired lines."""
    expired_lines = materialize(
        filter_expired(with_end_date(current_lines), "end_date", as_of).select(
            "feed", *_ALERT_FIELDS
        )
    )
    longest_expired = top_n_per_group(
        expired_lines, ["feed"], ["end_date", "line_id"], limit, "position"
    )
    feed_results = longest_expired.groupBy("feed").agg(
        F.sort_array(
            F.collect_list(F.struct("position", F.struct(*_ALERT_FIELDS).alias("line")))
        )["line"].alias("results")
    )
    counts = (
        expired_lines.groupBy("feed")
        .agg(F.count("*").alias("expired_count"))
        .select("*", status_code())
    )
    return counts.join(feed_results, "feed").select(
        "feed",
        "expired_count",
        message(),
        "status_code",
        F.col("results.line_id").alias("line_ids"),
        alert_payload("results"),
    )


def build_expiry_rollup(
    current_lines: DataFrame, aliases: DataFrame, as_of: date
) -> DataFrame:
    """Roll up line, expired and undated counts by country and supplier, by country, and overall."""
    line_counts = current_lines.groupBy("pais", "proveedor", "fin_tarifa").count()
    enriched = with_short_name(
        with_end_date(line_counts), aliases, "proveedor", "sply_nm"
    ).withColumn("ctry_cd", country_code("pais"))
    measures = [
        *expiry_counts("end_date", as_of, F.col("count")),
        F.min(F.when(F.col("end_date") <= as_of, F.col("end_date"))).alias(
            "oldest_end"
        ),
    ]
    level = (
        F.when(F.grouping("sply_nm") == 0, "supplier")
        .otherwise("country")
        .alias("level")
    )
    subtotals = enriched.groupingSets(
        [["ctry_cd", "sply_nm"], ["ctry_cd"]], "ctry_cd", "sply_nm"
    ).agg(level, *measures)
    # A rollup returns no grand total for empty input, whereas a global aggregate always returns a row.
    grand_total = enriched.agg(F.lit("total").alias("level"), *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level",
        "ctry_cd",
        "sply_nm",
        "line_count",
        "expired_count",
        "undated_count",
        "oldest_end",
    )


def _get_latest_end_dates(current_lines: DataFrame) -> DataFrame:
    return (
        with_end_date(current_lines)
        .groupBy(*TARIFF_KEY)
        .agg(
            F.max("end_date").alias("last_end"),
            F.count("end_date").alias("dated_lines"),
            F.count_if(F.col("end_date").isNull()).alias("undated_lines"),
        )
    )


def find_unrenewed_tariffs(current_lines: DataFrame, as_of: date) -> DataFrame:
    """Return expired tariffs that have no later validity period in the current snapshot."""
    return filter_expired(
        _get_latest_end_dates(current_lines), "last_end", as_of
    ).select(
        *TARIFF_KEY,
        "last_end",
        F.datediff(F.lit(as_of), "last_end").alias("days_overdue"),
        F.col("dated_lines").alias("expired_lines"),
        "undated_lines",
    )


def build_expiry_calendar(
    current_lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count expiring tariffs per feed and day in a date range, with their cumulative share of the feed."""
    expiry_date = F.when(
        F.col("last_end").between(start_date, end_date), F.col("last_end")
    ).alias("end_date")
    daily_counts = (
        _get_latest_end_dates(current_lines)
        .groupBy("feed", expiry_date)
        .agg(F.count("*").alias("tariff_count"))
    )
    running_count = F.sum(
        F.when(F.col("end_date").isNotNull(), F.col("tariff_count"))
    ).over(feed_window("end_date"))
    running_share = running_count / F.sum("tariff_count").over(
        Window.partitionBy("feed")
    )
    return daily_counts.withColumns(
        {"running_count": running_count, "running_share": running_share}
    ).dropna(subset="end_date")


def _count_arrivals(lines: DataFrame) -> DataFrame:
    """Count each drop's lines by arrival ``day`` and ``expiry``, the first day they count as expired."""
    arrivals = lines.groupBy(
        *DROP_KEY, F.to_date("arrived_at").alias("day"), "fin_tarifa"
    ).count()
    end_date = parse_us_date("fin_tarifa")
    arrivals_with_expiry = arrivals.select(
        *DROP_KEY,
        "day",
        "count",
        F.when(end_date.isNotNull(), F.greatest("day", end_date)).alias("expiry"),
    )
    return arrivals_with_expiry.groupBy(*DROP_KEY, "day", "expiry").agg(
        F.sum("count").alias("count")
    )


def _get_snapshot_intervals(arrivals: DataFrame) -> DataFrame:
    """Return when each drop was current: from its first arrival (``since``) to that of a newer drop (``until``)."""
    drops = arrivals.groupBy(*DROP_KEY).agg(
        F.min("day").alias("since"), F.min("expiry").alias("stale_since")
    )
    newer_drops_window = (
        Window.partitionBy("feed")
        .orderBy(F.desc("drop_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return drops.withColumn("until", F.min("since").over(newer_drops_window))


def find_stale_episodes(lines: DataFrame, as_of: date) -> DataFrame:
    """Return each run of consecutive days, up to ``as_of``, on which a feed had expired lines.

    This groups the repeated alerts of the daily check into a single incident.
    A ``drop_count`` above 1 means that new drops arrived but the feed remained stale.
    """
    intervals = _get_snapshot_intervals(_count_arrivals(lines)).withColumn(
        "stale_until", F.least(F.date_sub("until", 1), F.lit(as_of))
    )
    stale_intervals = intervals.filter(F.col("stale_since") <= F.col("stale_until"))
    is_contiguous = (
        F.datediff("stale_since", F.lag("stale_until").over(feed_window())) == 1
    )
    episodes = stale_intervals.withColumn(
        "opens", F.when(is_contiguous, 0).otherwise(1)
    ).withColumn("episode", F.sum("opens").over(feed_window()))
    first_day = F.min("stale_since")
    last_day = F.max("stale_until")
    return (
        episodes.groupBy("feed", "episode")
        .agg(
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            (F.datediff(last_day, first_day) + 1).cast("long").alias("day_count"),
            F.count("*").alias("drop_count"),
            (last_day == as_of).alias("ongoing"),
        )
        .drop("episode")
    )


def replay_checks(lines: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Backfill the daily freshness check, using only the lines that had arrived by each day.

    Each count increases on the day a line arrives or expires, and decreases when a newer drop arrives.
    A cumulative sum of these deltas computes all days at once.
    """
    arrivals = _count_arrivals(lines)
    snapshot_intervals = _get_snapshot_intervals(arrivals)

    def unpivot_measures(**start_cols: Column) -> Column:
        return F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("measure"), start_col.alias("start"))
                    for name, start_col in start_cols.items()
                ]
            )
        )

    undated_since = F.when(F.col("expiry").isNull(), F.col("day"))
    measure_intervals = (
        arrivals.join(snapshot_intervals, list(DROP_KEY))
        .select(
            "until",
            "count",
            unpivot_measures(
                line_count=F.col("day"),
                expired_count=F.col("expiry"),
                undated_count=undated_since,
            ),
        )
        .union(
            snapshot_intervals.select(
                "until",
                F.lit(1),
                unpivot_measures(
                    feed_count=F.col("since"), stale_feeds=F.col("stale_since")
                ),
            )
        )
    )

    increment = F.struct(F.col("start").alias("day"), F.col("count").alias("step"))
    decrement = F.struct(F.col("until").alias("day"), (-F.col("count")).alias("step"))
    deltas = (
        measure_intervals.filter(
            F.col("start") < F.coalesce("until", F.date_add(F.lit(end_date), 1))
        )
        .select("measure", F.inline(F.array(increment, decrement)))
        .filter(F.col("day") <= end_date)
        .select(F.greatest("day", F.lit(start_date)).alias("as_of"), "measure", "step")
    )
    date_spine = lines.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("as_of")
    )
    measures = [
        "feed_count",
        "line_count",
        "expired_count",
        "undated_count",
        "stale_feeds",
    ]
    daily_deltas = (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("as_of")
        .agg(
            *[
                F.sum(
                    F.when(F.col("measure") == name, F.col("step")).otherwise(0)
                ).alias(name)
                for name in measures
            ]
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    totals = daily_deltas.select(
        "as_of",
        *[F.sum(name).over(Window.orderBy("as_of")).alias(name) for name in measures],
    )
    return totals.select("*", status_code())
