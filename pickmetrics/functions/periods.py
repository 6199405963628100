"""Calendar rules for deriving a run's report day and its comparison periods."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    date_add,
    date_sub,
    dayofmonth,
    floor,
    get,
    inline,
    lit,
    replace,
    struct,
    trunc,
    unix_date,
)

# Days to subtract from the run date to get the report day, indexed by weekday (Monday = 0).
_DAYS_BACK = (3, 1, 1, 1, 1, 1, 1)


def report_day_for(run_date: date) -> date:
    """Return the report day: the previous Friday for Monday runs, otherwise the previous day."""
    return run_date - timedelta(days=_DAYS_BACK[run_date.weekday()])


def business_date(run_date: Column) -> Column:
    """Return the column expression equivalent of :func:`report_day_for`."""
    return date_sub(run_date, get(lit(list(_DAYS_BACK)), F.weekday(run_date)))


def report_stamp(day: Column) -> Column:
    """Format the date as yyyyMMdd for use in report names."""
    return replace(day.cast("string"), lit("-"))


def month_start(day: Column) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def period_bounds(day: Column) -> dict[str, Column]:
    """Return the comparison period bounds. 29 February maps to the 28th in the prior year."""
    prior_year_day = add_months(day, -12)
    return {
        "prior_day": date_sub(day, 1),
        "month_start": month_start(day),
        "year_start": trunc(day, "year"),
        "prior_year_start": trunc(prior_year_day, "year"),
        "prior_year_day": prior_year_day,
    }


def anniversary(day: Column) -> Column:
    """Return the first report day with ``day`` in its prior-year period (1 March for leap days)."""
    next_year = add_months(day, 12)
    return date_add(next_year, dayofmonth(day) - dayofmonth(next_year))


def running_periods(day: Column) -> Column:
    """Explode a date into two (``period``, ``period_start``) rows, for its month and year."""
    periods = [
        struct(lit(period).alias("period"), trunc(day, period).alias("period_start"))
        for period in ("month", "year")
    ]
    return inline(array(*periods))


def working_day_index(day: Column) -> Column:
    """Return a sequential business-day index in which Monday directly follows Friday."""
    weekday = F.weekday(day)
    return floor((unix_date(day) - weekday) / 7) * 5 + weekday
