"""Validate consumption bands and compute monthly electricity bills.

A band such as ``51-100`` covers consumption in (50, 100] kWh, and ``>500`` covers everything above 500.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.columns import with_columns_once
from kilowatch.functions.numbers import parse_band_lower_bound, parse_band_upper_bound
from kilowatch.operators.joins import lookup
from kilowatch.operators.validity import get_effective_periods
from kilowatch.profile import ENERGY_CHARGE, TARIFF_KEY, ALL_CONSUMPTION_BAND
from kilowatch.workspace import materialize

_CATEGORY_KEY = ("feed", "proveedor", "categoria")
_MONEY_TYPE = "decimal(30,6)"


def _with_band_bounds(df: DataFrame) -> DataFrame:
    """Add each band's kWh bounds: ``above`` (exclusive, null if unparseable) and ``up_to`` (inclusive)."""
    lower_bound = parse_band_lower_bound("consumo")
    upper_bound = parse_band_upper_bound("consumo")
    is_unbounded = F.coalesce(F.trim("consumo") == ALL_CONSUMPTION_BAND, F.lit(True))
    exclusive_lower_bound = (
        F.when(is_unbounded, 0)
        .when(upper_bound.isNull(), lower_bound)
        .when(lower_bound <= upper_bound, F.greatest(lower_bound - 1, F.lit(0)))
    )
    return with_columns_once(
        df, {"above": exclusive_lower_bound.cast("long"), "up_to": upper_bound}
    )


def find_band_discontinuities(current_lines: DataFrame) -> DataFrame:
    """Return the boundaries where the bands of a category and charge type have a gap or overlap.

    In a valid group, exactly one band starts at 0 and at the end of each other band, and none starts
    elsewhere. Counting starts and ends per boundary finds every discontinuity without a sort or
    self-join. Groups with an unparseable band cannot be validated and are excluded.
    """
    group_key = F.struct(*_CATEGORY_KEY, "tipo_de_cargo").alias("ladder")
    bands = materialize(
        _with_band_bounds(current_lines.select(*TARIFF_KEY).distinct()).select(
            group_key, "above", "up_to"
        )
    )

    def make_boundary(kwh: Column, end_count: int, start_count: int) -> Column:
        return F.struct(
            kwh.alias("limit_kwh"),
            F.lit(end_count).alias("ending"),
            F.lit(start_count).alias("starting"),
        )

    boundaries = bands.select(
        "ladder",
        F.inline(
            F.array(
                make_boundary(F.lit(0), 0, 0),
                make_boundary(F.col("above"), 0, 1),
                make_boundary(F.col("up_to"), 1, 0),
            )
        ),
    )
    boundary_counts = (
        boundaries.dropna(subset="limit_kwh")
        .groupBy("ladder", "limit_kwh")
        .agg(
            F.sum("ending").alias("bands_ending"),
            F.sum("starting").alias("bands_starting"),
        )
    )
    effective_end_count = F.when(F.col("limit_kwh") == 0, 1).otherwise(
        F.col("bands_ending")
    )
    discontinuities = boundary_counts.filter(
        (effective_end_count != 1) | (F.col("bands_starting") != 1)
    )
    unparseable_groups = (
        bands.filter(F.col("above").isNull()).select("ladder").distinct()
    )
    return lookup(discontinuities, unparseable_groups, "ladder", "anti").select(
        "ladder.*", "limit_kwh", "bands_ending", "bands_starting"
    )


def compute_monthly_bills(
    current_lines: DataFrame, as_of: date, consumptions: Sequence[int]
) -> DataFrame:
    """Compute the monthly bill per flat-rate category for each kWh value in ``consumptions``.

    Each band prices the kWh that fall within it, and the fixed charges of the band containing the
    total consumption are added. ``total`` is null unless the priced kWh sum to the consumption
    and every fixed charge has a parseable band. Time-of-use and demand charges are excluded because
    they depend on more than kWh.
    """
    rates = _with_band_bounds(
        get_effective_periods(current_lines, [as_of], ["precio_kwh", "tarifa_cargo"])
    )
    rates_by_consumption = rates.withColumn("kwh", F.explode(F.lit(list(consumptions))))
    is_energy = (F.col("tipo_de_cargo") == ENERGY_CHARGE) & F.col(
        "precio_kwh"
    ).isNotNull()
    band_kwh = F.when(
        is_energy, F.greatest(F.least("kwh", "up_to") - F.col("above"), F.lit(0))
    )
    meets_lower_bound = (F.col("above") == 0) | (F.col("above") < F.col("kwh"))
    is_in_band = meets_lower_bound & (F.col("kwh") <= F.coalesce("up_to", "kwh"))
    bills = rates_by_consumption.groupBy(*_CATEGORY_KEY, "kwh").agg(
        F.sum(band_kwh).alias("priced_kwh"),
        F.sum(band_kwh * F.col("precio_kwh")).cast(_MONEY_TYPE).alias("energy_cost"),
        F.coalesce(F.sum(F.when(is_in_band, F.col("tarifa_cargo"))), F.lit(0))
        .cast(_MONEY_TYPE)
        .alias("fixed_charge"),
        F.bool_and(F.col("tarifa_cargo").isNull() | F.col("above").isNotNull()).alias(
            "legible"
        ),
    )
    total = F.when(
        (F.col("priced_kwh") == F.col("kwh")) & F.col("legible"),
        F.col("energy_cost") + F.col("fixed_charge"),
    )
    return (
        bills.dropna(subset="priced_kwh")
        .withColumn("total", total.cast(_MONEY_TYPE))
        .drop("legible")
    )
