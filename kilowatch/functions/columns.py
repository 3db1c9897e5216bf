"""Helpers for referencing and computing columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks, as file headers can."""
    return F.col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced inside a higher-order function."""
    return F.transform(F.array(value), func)[0]


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in downstream filters.

    Catalyst inlines a projected expression into every filter that references it, so a date would be
    parsed once per comparison. A generator acts as an optimisation barrier that prevents this.
    """
    passthrough_columns = [
        quoted_col(name) for name in df.columns if name not in columns
    ]
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*passthrough_columns, F.inline(F.array(values)))


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return a sorted array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(conditions[label], label) for label in sorted(conditions)])
    )


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted numeric array, or null if it is empty."""
    size = F.size(values)
    lower, upper = (
        F.get(values, F.floor(position / 2).cast("int"))
        for position in (size - 1, size)
    )
    return (lower + upper) / 2
