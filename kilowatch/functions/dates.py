"""Parsers for the date formats used by senders.

Each parser rearranges the text into year-month-day and casts it. The result is independent of the
time zone, ANSI mode and parser policy, so no session configuration has to be changed.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime, timezone

from pyspark.errors import (
    IllegalArgumentException,
    SparkRuntimeException,
    SparkUpgradeException,
)
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.columns import ColumnOrName, as_column, bind_once
from kilowatch.profile import MISSING_TOKENS

US_FORMAT = "MM/dd/yyyy"
ISO_FORMAT = "yyyy-MM-dd"

DateParser = Callable[[Column], Column]

_DAY = r"(0?[1-9]|[12]\d|3[01])"
_MONTH = r"(0?[1-9]|1[0-2])"
_YEAR = r"(?!0000)(\d{4})"


def _parse_with_regex(text: ColumnOrName, pattern: str, replacement: str) -> Column:
    # Non-matching text becomes "--". Convert it to null first because a failing cast is slow.
    rearranged = F.regexp_replace(text, rf"(?s)^(?:{pattern})?.*", replacement)
    return F.nullif(rearranged, F.lit("--")).try_cast("date")


def parse_us_date(text: ColumnOrName) -> Column:
    """Parse a month/day/year date, or return null if invalid. Leading blanks and a trailing time are ignored."""
    return _parse_with_regex(text, rf"[ \t]*{_MONTH}/{_DAY}/{_YEAR}(?!\d)", "$3-$1-$2")


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse a day/month/year date with the same rules as `parse_us_date`."""
    return _parse_with_regex(text, rf"[ \t]*{_DAY}/{_MONTH}/{_YEAR}(?!\d)", "$3-$2-$1")


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a yyyyMMdd date of exactly eight digits, or return null if invalid."""
    return _parse_with_regex(text, rf"{_YEAR}(\d\d)(\d\d)\z", "$1-$2-$3")


def coerce_date(
    text: ColumnOrName, day_first: bool = False, formats: Sequence[str] = ()
) -> Column:
    """Parse a spreadsheet date (yyyy-MM-dd or month/day/year, with an optional time), or return null if invalid.

    The day/month order is never inferred; pass ``day_first`` for senders known to use day/month/year.
    ``formats`` are additional Spark datetime patterns, such as ``yyyy/MM/dd``, tried in order before the defaults.
    """
    slash_pattern, month_day_groups = (
        (f"{_DAY}/{_MONTH}", "$2$5-$3$4")
        if day_first
        else (f"{_MONTH}/{_DAY}", "$2$4-$3$5")
    )
    fallback = _parse_with_regex(
        text,
        rf" *(?:{_YEAR}-(\d\d)-(\d\d)|{slash_pattern}/{_YEAR})(?: |\z)",
        f"$1$6-{month_day_groups}",
    )
    return F.coalesce(
        *(_parse_with_format(text, F.lit(pattern)) for pattern in formats), fallback
    )


def parse_date_with_formats(text: ColumnOrName, formats: ColumnOrName) -> Column:
    """Try an array of Spark datetime patterns and return the first valid date, or null if there is none."""
    return F.get(
        F.array_compact(
            F.transform(formats, lambda pattern: _parse_with_format(text, pattern))
        ),
        0,
    )


def find_invalid_patterns(spark: SparkSession, patterns: Collection[str]) -> set[str]:
    """Return the datetime patterns that Spark rejects, such as ``YYYY/MM/DD``."""

    def any_invalid(candidates: Collection[str]) -> bool:
        try:
            spark.sql("SELECT 1").select(
                *(
                    _parse_with_format(F.lit("1"), F.lit(pattern))
                    for pattern in candidates
                )
            ).collect()
        except (SparkUpgradeException, SparkRuntimeException, IllegalArgumentException):
            return True
        return False

    return (
        {pattern for pattern in patterns if any_invalid([pattern])}
        if patterns and any_invalid(patterns)
        else set()
    )


def _parse_with_format(text: ColumnOrName, pattern: Column) -> Column:
    date_expr = F.call_function("try_to_date", F.trim(text), pattern)
    return bind_once(
        date_expr, lambda parsed: F.when(F.year(parsed).between(1, 9999), parsed)
    )


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or space-only text, or a missing-value token such as ``N/A``."""
    text = as_column(text)
    return text.isNull() | (F.trim(text) == "") | text.isin(*MISSING_TOKENS)


def format_date(date_col: ColumnOrName, pattern: str = US_FORMAT) -> Column:
    return F.date_format(date_col, pattern)


def resolve_as_of(as_of: date | None = None) -> date:
    """Return ``as_of``, defaulting to today in UTC. Call once per run so the date stays fixed across midnight."""
    return as_of or datetime.now(timezone.utc).date()


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month, from the month of ``start_date`` through the month of ``end_date``."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [date(month // 12, month % 12 + 1, 1) for month in months]
