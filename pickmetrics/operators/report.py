"""Report assembly, report calendars and sort order. A report maps table names to DataFrames."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, date_add, lit

from pickmetrics.functions.arithmetic import alias_columns
from pickmetrics.functions.periods import business_date, period_bounds, report_stamp
from pickmetrics.operators.compare import kpi_comparison
from pickmetrics.operators.history import build_history_overview
from pickmetrics.operators.kpis import (
    area_totals,
    compute_hourly_totals,
    compute_summary_and_hourly,
)
from pickmetrics.schemas import DAY_KEYS, SUMMARY_KPIS
from pickmetrics.settings import DEFAULTS, Settings

Report = dict[str, DataFrame]

# Sort keys for each aggregated table. Metrics sort in SUMMARY_KPIS order, not alphabetically.
ROW_ORDER = {
    "summary": (*DAY_KEYS, "metric"),
    "hourly": (*DAY_KEYS, "hour_from"),
    "comparison": (*DAY_KEYS, "metric"),
    "hour_totals": ("pick_date", "pick_hour"),
    "area_totals": ("pick_date", "area"),
    "history": (*DAY_KEYS, "hour_from", "history_id"),
    "history_overview": DAY_KEYS,
}


def build_report_days(
    spark: SparkSession, first_day: date, last_day: date, segment: str
) -> DataFrame:
    """Build a date spine of ``pick_date`` and ``segment`` for an inclusive date range."""
    offsets = spark.range((last_day - first_day).days + 1, numPartitions=1)
    day = date_add(lit(first_day), col("id").cast("int"))
    return offsets.select(day.alias("pick_date"), lit(segment).alias("segment"))


def with_report_day(runs: DataFrame) -> DataFrame:
    """Add ``report_day``: the run's requested date if set, otherwise derived from its start date."""
    default_day = business_date(col("started_at").cast("date"))
    return runs.withColumn("report_day", coalesce("requested_date", default_day))


def build_report_calendar(runs: DataFrame) -> DataFrame:
    """Return the report day, report stamp and comparison period bounds for each job run."""
    day = col("report_day")
    derived_exprs = {"report_stamp": report_stamp(day), **period_bounds(day)}
    return with_report_day(runs).select("run_id", day, *alias_columns(derived_exprs))


def filter_report_scope(
    df: DataFrame, day: date | None = None, segment: str | None = None
) -> DataFrame:
    """Filter rows by ``day`` and ``segment``, both optional.

    If the table has no segment column, all rows are assigned the requested segment.
    """
    if day is not None:
        df = df.filter(col("pick_date") == day)
    if segment is None:
        return df
    if "segment" in df.columns:
        return df.filter(col("segment") == segment)
    return df.withColumn("segment", lit(segment))


def build_daily_report(
    detail: DataFrame,
    history: DataFrame,
    day: date,
    segment: str | None = None,
    settings: Settings = DEFAULTS,
) -> Report:
    """Build the summary, hourly and comparison tables for a day and segment, even with no picks."""
    segment = settings.segment if segment is None else segment
    days = build_report_days(detail.sparkSession, day, day, segment)
    summary, hourly = compute_summary_and_hourly(
        filter_report_scope(detail, day, segment), days, settings
    )
    comparison = kpi_comparison(summary, filter_report_scope(history, segment=segment))
    return {"summary": summary, "hourly": hourly, "comparison": comparison}


def build_standard_report(
    detail: DataFrame, history: DataFrame, settings: Settings = DEFAULTS
) -> Report:
    """Build the detail, summary, hourly and comparison tables for all days with positions."""
    summary, hourly = compute_summary_and_hourly(detail, settings=settings)
    comparison = kpi_comparison(summary, history)
    return {
        "detail": detail,
        "summary": summary,
        "hourly": hourly,
        "comparison": comparison,
    }


def extended_report(
    detail: DataFrame, summary: DataFrame, hourly: DataFrame, history: DataFrame
) -> Report:
    """Build the seven-table report, with totals and the full history instead of a comparison."""
    return {
        "detail": detail,
        "summary": summary,
        "hourly": hourly,
        "hour_totals": compute_hourly_totals(detail),
        "area_totals": area_totals(detail),
        "history": history,
        "history_overview": build_history_overview(history),
    }


def sort_report(df: DataFrame, name: str, *leading_cols: str) -> DataFrame:
    """Sort an aggregated report table by ``leading_cols``, then by its ``ROW_ORDER`` keys."""
    return df.orderBy(*leading_cols, *map(_sort_key, ROW_ORDER[name]))


def _sort_key(name: str) -> Column:
    if name == "metric":
        return array_position(lit(list(SUMMARY_KPIS)), col(name))
    return col(name)
