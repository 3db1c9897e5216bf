"""Conform source columns and values to the standard schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions import numbers
from kilowatch.functions.columns import (
    ColumnOrName,
    with_columns_once,
    matching_labels,
    quoted_col,
)
from kilowatch.functions.dates import coerce_date, format_date, is_blank, parse_us_date
from kilowatch.functions.names import country_code
from kilowatch.operators.joins import lookup
from kilowatch.profile import (
    DATE_COLUMNS,
    PRICE_COLUMNS,
    REQUIRED_COLUMNS,
    SHORT_NAME,
    STANDARD_NAMES,
    UNKNOWN_SUPPLIER,
)

STANDARD_COLUMNS = (*STANDARD_NAMES.values(), SHORT_NAME)
_STANDARD_DATES = tuple(STANDARD_NAMES[name] for name in DATE_COLUMNS)


class MissingColumnsError(ValueError):
    """Raised when a column required for standardisation is missing from every input file."""


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` and filling missing columns with null."""
    available_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        available_dfs,
    )


def require_columns(columns: Sequence[str]) -> None:
    if missing := sorted(set(REQUIRED_COLUMNS) - {name.lower() for name in columns}):
        raise MissingColumnsError(f"No file has the column {', '.join(missing)}")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns case-insensitively in one pass, preserving order and ignoring missing columns."""
    lowercase_mapping = {old.lower(): new for old, new in mapping.items()}
    return df.toDF(*[lowercase_mapping.get(name.lower(), name) for name in df.columns])


def with_short_name(
    df: DataFrame,
    aliases: DataFrame,
    supplier_col: ColumnOrName,
    output_col: str,
    default: str | None = UNKNOWN_SUPPLIER,
    hashed: bool = False,
) -> DataFrame:
    """Add the supplier's short name by exact alias match, or ``default``. ``hashed`` is passed to `lookup`."""
    alias_lookup = aliases.select(
        F.col("full_name").alias("_spelling"), F.col("short_name").alias("_short_name")
    )
    keyed = df.select(
        "*",
        (
            quoted_col(supplier_col) if isinstance(supplier_col, str) else supplier_col
        ).alias("_spelling"),
    )
    joined = lookup(keyed, alias_lookup, "_spelling", "left", hashed=hashed)
    return joined.withColumn(
        output_col, F.coalesce("_short_name", F.lit(default))
    ).drop("_spelling", "_short_name")


def standardize(raw: DataFrame, aliases: DataFrame, hashed: bool = False) -> DataFrame:
    """Rename the tariff columns, parse dates, map countries to codes and add the supplier short name.

    Extra columns pass through. Any that collides with a renamed tariff column gets the suffix ``_as_sent``,
    and an existing short name is overwritten. The row count is unchanged, and prices remain strings.
    """
    require_columns(raw.columns)
    existing_columns = {name.lower() for name in raw.columns}
    target_names = [
        new for old, new in STANDARD_NAMES.items() if old in existing_columns
    ]
    renamed = rename_columns(
        raw.drop(SHORT_NAME),
        {**{name: f"{name}_as_sent" for name in target_names}, **STANDARD_NAMES},
    )
    country_col = STANDARD_NAMES["pais"]
    typed = renamed.withColumns(
        {
            **{name: parse_us_date(name) for name in _STANDARD_DATES},
            country_col: country_code(country_col),
        }
    )
    return with_short_name(
        typed, aliases, STANDARD_NAMES["proveedor"], SHORT_NAME, hashed=hashed
    )


def select_standard_columns(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns``, then the twelve standard columns with lowercase names (null if missing)."""
    existing_columns = {name.upper() for name in df.columns}
    typed_nulls = {
        name: F.lit(None).cast("date" if name in _STANDARD_DATES else "string")
        for name in STANDARD_COLUMNS
    }
    exprs = [
        F.col(name) if name in existing_columns else typed_nulls[name]
        for name in STANDARD_COLUMNS
    ]
    return df.select(
        *leading_columns,
        *[expr.alias(name.lower()) for name, expr in zip(STANDARD_COLUMNS, exprs)],
    )


def normalize_dates(
    df: DataFrame,
    columns: Sequence[str] = DATE_COLUMNS,
    day_first: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Format the date ``columns`` as MM/dd/yyyy strings, ignoring missing columns.

    An invalid date becomes null and its column name is recorded in ``bad_columns``. With
    ``strict`` it fails the query instead. Blank values become null and are not treated as errors.
    """
    existing_columns = [name for name in columns if name in df.columns]
    parsed_dates = {name: coerce_date(name, day_first) for name in existing_columns}
    bad_columns = matching_labels(
        {
            name: parsed_dates[name].isNull() & ~is_blank(name)
            for name in existing_columns
        }
    ).cast("array<string>")
    formatted_dates = {
        name: format_date(parsed_date) for name, parsed_date in parsed_dates.items()
    }
    normalized = df.withColumns({**formatted_dates, "bad_columns": bad_columns})
    if not strict:
        return normalized
    error_message = F.concat(F.lit("Not a date in "), F.array_join("bad_columns", ", "))
    return normalized.filter(
        F.assert_true(F.size("bad_columns") == 0, error_message).isNull()
    )


def parse_prices_and_bands(lines: DataFrame) -> DataFrame:
    """Parse prices into decimals and the consumption band into lower and upper bounds.

    ``unreadable_prices`` counts the non-null prices in each row that failed to parse.
    """
    parsed = with_columns_once(
        lines, {f"_{name}": numbers.parse_price(name) for name in PRICE_COLUMNS}
    )
    parse_failures = [
        (F.col(name).isNotNull() & F.col(f"_{name}").isNull()).cast("int")
        for name in PRICE_COLUMNS
    ]
    return parsed.withColumns(
        {
            **{name: F.col(f"_{name}") for name in PRICE_COLUMNS},
            "unreadable_prices": sum(parse_failures),
            "band_from": numbers.parse_band_lower_bound("consumo"),
            "band_to": numbers.parse_band_upper_bound("consumo"),
        }
    ).drop(*[f"_{name}" for name in PRICE_COLUMNS])
