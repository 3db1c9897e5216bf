"""Energy price reports. Zero and unparseable prices are excluded unless stated otherwise."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.columns import with_columns_once
from kilowatch.functions.dates import month_starts
from kilowatch.functions.names import country_code
from kilowatch.functions.numbers import (
    MICROS_PER_UNIT,
    PRICE_DIGITS,
    from_micros,
    parse_price,
    to_micros,
)
from kilowatch.operators.conform import with_short_name
from kilowatch.operators.ranking import (
    max_per_group,
    compute_median_bounds,
    top_n_per_group,
)
from kilowatch.operators.tariffs import (
    feed_window,
    tariff_window,
    periods,
    with_prices,
    with_validity,
)
from kilowatch.operators.validity import get_effective_periods
from kilowatch.profile import TARIFF_KEY
from kilowatch.workspace import materialize, stage

_ENERGY_PRICE_COLUMNS = ["precio_kwh"]


def get_priced_periods(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the periods with a positive energy price."""
    return periods(lines, _ENERGY_PRICE_COLUMNS, extra_columns).filter(
        F.col("precio_kwh") > 0
    )


def _get_priced_lines(lines: DataFrame) -> DataFrame:
    """Add ``ctry_cd`` and ``price`` and drop lines where either is null. Zero prices are kept."""
    return with_columns_once(
        lines, {"ctry_cd": country_code("pais"), "price": parse_price("precio_kwh")}
    ).dropna(subset=["ctry_cd", "price"])


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def find_price_changes(lines: DataFrame) -> DataFrame:
    """Return the periods whose price differs from that of the tariff's previous priced period."""
    new_price = F.col("precio_kwh")
    old_price = F.col("old_price")
    lagged = get_priced_periods(lines).withColumn(
        "old_price", F.lag(new_price).over(tariff_window("start_date"))
    )
    return lagged.filter(new_price != old_price).select(
        "line_id",
        *TARIFF_KEY,
        "start_date",
        old_price,
        new_price.alias("new_price"),
        _ratio(new_price, old_price).alias("price_ratio")
    )


def find_price_corrections(lines: DataFrame) -> DataFrame:
    """Return each change to a period's price relative to the previous drop that priced it.

    ``days_in_force`` is the number of days of the period already elapsed and billed at the old price.
    """
    new_price = F.col("precio_kwh")
    old_price = F.col("old_price")
    priced = with_validity(
        with_prices(lines, _ENERGY_PRICE_COLUMNS).filter(new_price > 0)
    ).filter(F.col("start_date") <= F.col("end_date"))
    period_key = [*TARIFF_KEY, "start_date"]
    deduplicated = max_per_group(
        priced, [*period_key, "drop_date"], ["line_id", "end_date", "precio_kwh"]
    )
    lagged = deduplicated.withColumn(
        "old_price",
        F.lag(new_price).over(
            Window.partitionBy(F.xxhash64(*period_key), *period_key).orderBy(
                "drop_date"
            )
        ),
    )
    elapsed_days = F.least(
        F.datediff("drop_date", "start_date"), F.datediff("end_date", "start_date") + 1
    )
    return lagged.filter(new_price != old_price).select(
        "line_id",
        *period_key,
        "drop_date",
        old_price,
        new_price.alias("new_price"),
        F.greatest(elapsed_days, F.lit(0)).alias("days_in_force")
    )


def compute_monthly_prices(
    lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the mean price per country, charge type and month, weighting periods by their days in the month."""
    date_ranges = (
        get_priced_periods(lines, "pais")
        .groupBy(
            country_code("pais").alias("ctry_cd"),
            "tipo_de_cargo",
            F.greatest("start_date", F.lit(start_date)).alias("start"),
            F.least("end_date", F.lit(end_date)).alias("end"),
        )
        .agg(F.count("*").alias("periods"), F.sum("precio_kwh").alias("prices"))
    )
    monthly_ranges = date_ranges.filter(
        F.col("ctry_cd").isNotNull() & (F.col("start") <= F.col("end"))
    ).withColumn(
        "month",
        F.explode(
            F.sequence(
                F.trunc("start", "month"), "end", F.make_ym_interval(months=F.lit(1))
            )
        ),
    )
    overlap_days = (
        F.datediff(F.least("end", F.last_day("month")), F.greatest("start", "month"))
        + 1
    )
    tariff_days = F.sum(F.col("periods") * overlap_days)
    return monthly_ranges.groupBy("ctry_cd", "tipo_de_cargo", "month").agg(
        tariff_days.alias("tariff_days"),
        _ratio(F.sum(F.col("prices") * overlap_days), tariff_days).alias("mean_price"),
    )


def compute_chained_index(
    lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute a monthly chained price index (base 100) per feed from matched tariffs.

    Each ``link`` is the geometric mean of the price ratios of the tariffs that are priced on the
    first of both months, so added or removed tariffs do not affect it.
    """
    months = month_starts(start_date, end_date)
    priced = get_effective_periods(lines, months, _ENERGY_PRICE_COLUMNS).filter(
        F.col("precio_kwh") > 0
    )
    window = tariff_window("on_date")
    is_consecutive = F.lag("on_date").over(window) == F.add_months("on_date", -1)
    log_ratio = F.when(
        is_consecutive,
        F.log(_ratio(F.col("precio_kwh"), F.lag("precio_kwh").over(window))),
    )
    links = (
        priced.select(
            "feed", F.col("on_date").alias("month"), log_ratio.alias("change")
        )
        .groupBy("feed", "month")
        .agg(F.count("change").alias("matched"), F.avg("change").alias("change"))
    )
    date_spine = (
        lines.select("feed").distinct().withColumn("month", F.explode(F.lit(months)))
    )
    return (
        date_spine.join(links, ["feed", "month"], "left")
        .fillna(0)
        .select(
            "feed",
            "month",
            "matched",
            F.exp("change").alias("link"),
            (100 * F.exp(F.sum("change").over(feed_window("month")))).alias(
                "price_index"
            ),
        )
    )


def find_cheapest_suppliers(
    current_lines: DataFrame, aliases: DataFrame, as_of: date, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` cheapest known suppliers on ``as_of`` per country, category, charge type and band."""
    active_lines = with_validity(
        _get_priced_lines(current_lines).filter(F.col("price") > 0)
    ).filter(F.lit(as_of).between(F.col("start_date"), F.col("end_date")))
    mapped_lines = with_short_name(
        active_lines, aliases, "proveedor", "sply_nm", default=None
    ).dropna(subset="sply_nm")
    market = F.struct("ctry_cd", "categoria", "tipo_de_cargo", "consumo").alias(
        "market"
    )
    offers = materialize(
        mapped_lines.groupBy(market, "sply_nm").agg(F.min("price").alias("price"))
    )
    supplier_counts = offers.groupBy("market").agg(F.count("*").alias("supplier_count"))
    return (
        top_n_per_group(offers, ["market"], ["price", "sply_nm"], top_n, "position")
        .join(supplier_counts, "market")
        .select("market.*", "position", "sply_nm", "price", "supplier_count")
    )


def find_price_outliers(lines: DataFrame, factor: int = 10) -> DataFrame:
    """Return the lines priced more than ``factor`` times above or below the median for their country and year."""
    priced = stage(
        _get_priced_lines(lines)
        .filter(F.col("price") > 0)
        .select(
            "line_id",
            "feed",
            "ctry_cd",
            F.year("drop_date").alias("year"),
            to_micros("price").alias("micros"),
        )
    )
    # Safe to broadcast: there are only five country codes and a bounded number of years.
    median_bounds = compute_median_bounds(
        priced, ["ctry_cd", "year"], "micros", PRICE_DIGITS, few_groups=True
    )
    # Double both sides to stay in integer arithmetic, so comparisons at the threshold are exact.
    doubled_price = 2 * F.col("micros")
    doubled_median = F.col("lower") + F.col("upper")
    direction = F.when(doubled_price > factor * doubled_median, "high").when(
        doubled_price * factor < doubled_median, "low"
    )
    return (
        priced.join(F.broadcast(median_bounds), ["ctry_cd", "year"])
        .select(
            "line_id",
            "feed",
            "ctry_cd",
            from_micros("micros").alias("price"),
            (doubled_median / (2 * MICROS_PER_UNIT)).alias("peer_median"),
            direction.alias("direction"),
        )
        .dropna(subset="direction")
    )


def estimate_price_quantiles(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per country and month, including zero prices.

    Each estimate is an observed price with a relative rank error of at most ``1 / accuracy``.
    """
    monthly_stats = (
        _get_priced_lines(lines)
        .groupBy("ctry_cd", F.trunc("drop_date", "month").alias("month"))
        .agg(
            F.count("*").alias("price_count"),
            F.percentile_approx(to_micros("price"), [0.05, 0.5, 0.95], accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantiles = [
        from_micros(F.col("quantiles")[index]).alias(name)
        for index, name in enumerate(["p05", "p50", "p95"])
    ]
    return monthly_stats.select("ctry_cd", "month", "price_count", *quantiles)
