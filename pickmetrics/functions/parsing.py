"""Lenient type conversions that return null for malformed values instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract, rint, when

# Spark's casts also accept '1D', 'NaN' or '2023-03', so validate against these patterns first.
_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_DATE = r"\A *+((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]|\z)"

_NON_FINITE_SPELLINGS = ("NaN", "Infinity", "-Infinity")


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def is_positive(number: Column) -> Column:
    """Return whether the number is finite and greater than 0. Null evaluates to false."""
    return (finite(number) > 0).eqNullSafe(True)


def to_number(text: Column) -> Column:
    """Parse a finite number, allowing a sign, decimal point, exponent and surrounding spaces."""
    return when(text.rlike(_DECIMAL_NUMBER), finite(text.try_cast("double")))


def to_stored_double(text: Column) -> Column:
    """Parse like :func:`to_number`, but also accept NaN and infinity as Spark serializes them."""
    is_non_finite = text.isin(*_NON_FINITE_SPELLINGS)
    return when(is_non_finite, text.try_cast("double")).otherwise(to_number(text))


def to_whole_number(text: Column) -> Column:
    """Parse a whole number that fits in an int: '8.0' becomes 8 and '8.5' becomes null."""
    number = to_number(text)
    return when(number == rint(number), number.try_cast("int"))


def to_iso_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, ignoring any suffix that starts with a space or 'T'."""
    return regexp_extract(text, _ISO_DATE, 1).try_cast("date")


def blank_if_null(value: Column) -> Column:
    """Cast to string without trimming, replacing null with an empty string."""
    return coalesce(value.cast("string"), lit(""))


def null_if_blank(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)
