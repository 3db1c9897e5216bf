"""Base views of the line archive, shared by many reports.

Raw lines are aggregated rather than windowed, so Spark can partially aggregate skewed groups before a shuffle.
Windows are applied afterwards, over a feed's drops or a tariff's periods, which have at most one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.columns import with_columns_once
from kilowatch.functions.dates import parse_us_date
from kilowatch.functions.numbers import parse_price
from kilowatch.operators.grouping import reduce_within_groups
from kilowatch.operators.joins import lookup
from kilowatch.operators.ranking import max_per_group
from kilowatch.profile import PRICE_COLUMNS, TARIFF_KEY
from kilowatch.workspace import materialize

DROP_KEY = ("feed", "drop_date")
SUPPLIER_KEY = ("feed", "proveedor")


def feed_window(order_by: str = "drop_date") -> Window:
    return Window.partitionBy("feed").orderBy(order_by)


def tariff_window(*order_by: str) -> Window:
    return Window.partitionBy(*TARIFF_KEY).orderBy(*order_by)


def tariff_key_struct() -> Column:
    """Return the tariff key as a struct for null-safe joins, since null struct fields compare as equal."""
    return F.struct(*TARIFF_KEY).alias("tariff")


def get_latest_drop_dates(lines: DataFrame) -> DataFrame:
    """Return the latest ``drop_date`` for each feed."""
    return materialize(lines.groupBy("feed").agg(F.max("drop_date").alias("drop_date")))


def get_current_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of each feed's latest drop, regardless of arrival time."""
    return get_lines_for_drops(lines, get_latest_drop_dates(lines))


def get_lines_for_drops(
    lines: DataFrame, drops: DataFrame, how: str = "semi"
) -> DataFrame:
    """Return the lines of the given drops. With ``how="inner"``, include the other columns of ``drops``.

    Drop dates have low cardinality, so they are also collected into a filter for predicate pushdown.
    """
    drop_dates = [
        row.drop_date for row in drops.select("drop_date").distinct().collect()
    ]
    return lookup(
        lines.filter(F.col("drop_date").isin(drop_dates)), drops, DROP_KEY, how
    )


def build_drop_sequence(lines: DataFrame) -> DataFrame:
    """Return each drop with its line ``count`` and the dates of its feed's ``previous_drop`` and ``next_drop``."""
    drops = lines.groupBy(*DROP_KEY).count()
    return materialize(
        drops.withColumns(
            {
                "previous_drop": F.lag("drop_date").over(feed_window()),
                "next_drop": F.lead("drop_date").over(feed_window()),
            }
        )
    )


def with_end_date(lines: DataFrame) -> DataFrame:
    return with_columns_once(lines, {"end_date": parse_us_date("fin_tarifa")})


def with_validity(lines: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``end_date``, the first and last day of validity."""
    return with_columns_once(
        lines,
        {
            "start_date": parse_us_date("inicio_tarifa"),
            "end_date": parse_us_date("fin_tarifa"),
        },
    )


def with_prices(lines: DataFrame, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Replace the price strings in ``columns`` with their parsed numeric values."""
    return (
        with_columns_once(lines, {name: parse_price(name) for name in columns})
        if columns
        else lines
    )


def periods(
    lines: DataFrame,
    price_columns: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one validity period per tariff and ``start_date``, from the latest drop that lists it.

    Lines that lack either date or end before they start are excluded. ``price_columns`` are parsed
    and ``extra_columns`` are passed through.

    The lines are counted eagerly to size the partitioning, independently of the session's shuffle partitions.
    The result is partitioned by tariff, so per-tariff windows and aggregations need no further shuffle.
    """
    period_key = [*TARIFF_KEY, "start_date"]
    value_columns = ["drop_date", "line_id", "end_date", *price_columns, *extra_columns]
    valid_lines = (
        with_validity(lines)
        .filter(F.col("start_date") <= F.col("end_date"))
        .select(*period_key, *value_columns)
    )
    latest_records = reduce_within_groups(
        valid_lines,
        TARIFF_KEY,
        lambda df: max_per_group(df, period_key, value_columns),
        counted=lines,
    )
    return with_prices(latest_records, price_columns)


def get_tariff_records_per_drop(
    lines: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one record per tariff and drop: the line with the latest start date, then the highest id.

    ``extra_columns`` are passed through.
    """
    parsed_lines = lines.withColumn("start_date", parse_us_date("inicio_tarifa"))
    latest_records = max_per_group(
        parsed_lines,
        [*TARIFF_KEY, "drop_date"],
        ["start_date", "line_id", "fin_tarifa", *PRICE_COLUMNS, *extra_columns],
    )
    return with_prices(with_end_date(latest_records)).drop("fin_tarifa")
