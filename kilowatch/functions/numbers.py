"""Parsers for prices and consumption bands, which arrive as free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowatch.functions.columns import ColumnOrName, as_column

PRICE_TYPE = "decimal(15,6)"
PRICE_DIGITS = 15
MICROS_PER_UNIT = 1_000_000


def is_price(text: ColumnOrName) -> Column:
    """Return true for 1-9 digits with up to six decimal places after a point or comma. Signed values are invalid."""
    return as_column(text).rlike(r"^ *\d{1,9}(?:[.,]\d{1,6})? *\z")


def parse_price(text: ColumnOrName) -> Column:
    """Parse a price as an exact decimal, or return null if invalid."""
    return F.when(
        is_price(text), F.replace(text, F.lit(","), F.lit(".")).cast(PRICE_TYPE)
    )


def to_micros(price: ColumnOrName) -> Column:
    """Convert a price to integer micros (millionths of a unit)."""
    return (as_column(price) * MICROS_PER_UNIT).cast("long")


def from_micros(micros: ColumnOrName) -> Column:
    return (as_column(micros).cast("decimal(15,0)") / MICROS_PER_UNIT).cast(PRICE_TYPE)


def parse_band_lower_bound(text: ColumnOrName) -> Column:
    """Parse the lower bound of a band such as ``0-50`` or ``>500``, or return null if invalid."""
    return _extract_number(text, r"^ *(?=\d{1,9}-\d{1,9} *\z|>\d{1,9} *\z)>?(\d+)")


def parse_band_upper_bound(text: ColumnOrName) -> Column:
    """Parse the upper bound of a band such as ``0-50``, or return null if open-ended or invalid."""
    return _extract_number(text, r"^ *\d{1,9}-(\d{1,9}) *\z")


def _extract_number(text: ColumnOrName, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).cast("long")
