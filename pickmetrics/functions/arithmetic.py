"""Division, rounding and sums that follow the report's null-handling rules."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, try_divide, when


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null if either is null or the denominator is 0."""
    return try_divide(numerator, denominator)


def relative_change(current: Column, baseline: Column) -> Column:
    """Return the change from the baseline as a fraction, where 0.1 is a 10% increase."""
    return guarded_ratio(current, baseline) - 1


def round_half_even(value: Column, decimals: int) -> Column:
    """Round by scaling the value, rounding half to even and scaling back.

    This matches the stored history. ``round`` and ``bround`` use the decimal representation
    instead, and would round 1.015 to 1.02 rather than 1.01.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to the range [lower, upper], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def total(column: Column | str) -> Column:
    """Return an aggregate that sums the non-null values, defaulting to 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(column_names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in column_names]
