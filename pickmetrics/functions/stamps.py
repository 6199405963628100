"""Decoding of the source's packed integer dates (yyyyMMdd) and times (HHmmss).

These run on every raw pick, so they use integer arithmetic to avoid string formatting and parsing.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_add,
    expr,
    lit,
    lpad,
    rpad,
    when,
)

FIRST_PACKED_DAY = date(1000, 1, 1)
LAST_PACKED_DAY = date(9999, 12, 31)


def pack_date(day: date) -> int:
    """Encode a date in the source's yyyyMMdd integer format, to allow predicate pushdown."""
    return day.year * 10_000 + day.month * 100 + day.day


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def packed_date(packed: Column) -> Column:
    """Decode an eight-digit yyyyMMdd integer, returning null if it is not a valid date."""
    year = integer_divide(packed, 10_000)
    month = integer_divide(packed, 100) % 100
    day = packed % 100
    month_offset = (year - FIRST_PACKED_DAY.year) * 12 + month - 1
    candidate = date_add(
        add_months(lit(FIRST_PACKED_DAY), month_offset.cast("int")), day - 1
    )
    has_eight_digits = packed.between(
        pack_date(FIRST_PACKED_DAY), pack_date(LAST_PACKED_DAY)
    )
    # An invalid day or month always rolls over into a different month.
    return when(has_eight_digits & (F.month(candidate) == month), candidate)


def padded_packed_date(packed: Column) -> Column:
    """Right-pad short values with zeros, then decode them with :func:`packed_date`."""
    padded = rpad(packed.cast("string"), 8, "0").try_cast("int")
    return when(packed.between(1, 99_999_999), packed_date(padded))


def packed_hour(packed: Column) -> Column:
    """Extract the hour from HHmmss, even if above 23. Return null for inputs outside 0-999999."""
    return when(_has_six_digit_form(packed), integer_divide(packed, 10_000).cast("int"))


def packed_minute(packed: Column) -> Column:
    """Extract the minute as a two-digit string. Return null for inputs outside 0-999999."""
    minute = integer_divide(packed, 100) % 100
    return when(_has_six_digit_form(packed), lpad(minute.cast("string"), 2, "0"))


def truncate_to_minute(packed: Column) -> Column:
    """Truncate a packed time to the minute. Return null for inputs outside 0-999999."""
    return when(_has_six_digit_form(packed), packed - packed % 100)


def wall_clock(day: Column, packed_time: Column) -> Column:
    """Combine a date and packed time into a ``timestamp_ntz``, or null if the time is invalid."""
    hour = integer_divide(packed_time, 10_000)
    minute = integer_divide(packed_time, 100) % 100
    second = packed_time % 100
    is_valid = packed_time.between(0, 235_959) & (minute < 60) & (second < 60)
    since_midnight = (hour * 3600 + minute * 60 + second) * expr("INTERVAL 1 SECOND")
    return when(is_valid, day.cast("timestamp_ntz") + since_midnight)


def minute_of_day(hour: Column, minute: Column) -> Column:
    """Return the minutes since midnight, or null if the hour or minute is invalid."""
    minute_int = when(minute != "", minute.try_cast("int"))
    return when(hour.between(0, 23) & minute_int.between(0, 59), hour * 60 + minute_int)


def _has_six_digit_form(packed: Column) -> Column:
    return packed.between(0, 999_999)
