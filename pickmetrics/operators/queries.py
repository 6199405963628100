"""Queries that compute the report tables from the source tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pickmetrics.audits.exports import unpivot_report
from pickmetrics.operators import compare, history, kpis, report
from pickmetrics.operators.normalize import normalize_positions
from pickmetrics.operators.report import sort_report
from pickmetrics.settings import Settings
from pickmetrics.sources.tables import DataFolder

# Default report day for single-day queries.
REPORT_DAY = date(2024, 3, 5)


def extract_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, deduplicated positions for all days."""
    return DataFolder(spark, data_dir).positions()


def enrich_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail table for all days, logging any rejected tour keys."""
    return DataFolder(spark, data_dir).sources().checked().detail()


def normalize_position_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archived position sheets to typed positions."""
    return normalize_positions(DataFolder(spark, data_dir).position_sheets)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight summary KPIs for each day."""
    return kpis.compute_daily_summary(DataFolder(spark, data_dir).detail())


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded hourly KPIs for each day."""
    return kpis.hourly_kpis(DataFolder(spark, data_dir).detail(with_tours=True))


def kpi_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's KPIs with their four baselines from the stored history."""
    folder = DataFolder(spark, data_dir)
    return compare.kpi_comparison(
        kpis.compute_daily_summary(folder.detail()), folder.history()
    )


def daily_report(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    segment: str | None = None,
) -> DataFrame:
    """Return one day's summary, hourly and comparison tables, unpivoted to one row per cell."""
    folder = DataFolder(spark, data_dir)
    settings = Settings(all_sites=segment is not None)
    detail = folder.sources().between(day, day).detail(settings)
    return unpivot_report(
        report.build_daily_report(detail, folder.history(), day, segment, settings)
    )


def hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals grouped and sorted by day and hour."""
    return sort_report(
        kpis.compute_hourly_totals(DataFolder(spark, data_dir).detail()), "hour_totals"
    )


def area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals grouped and sorted by day and storage area."""
    return sort_report(
        kpis.area_totals(DataFolder(spark, data_dir).detail()), "area_totals"
    )


def history_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean hourly KPIs, grouped and sorted by day and segment."""
    overview = history.build_history_overview(DataFolder(spark, data_dir).history())
    return sort_report(overview, "history_overview")


def history_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored day's KPIs with the four baselines a rerun of that day would use."""
    return compare.history_baselines(DataFolder(spark, data_dir).history())


def report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report day and comparison period bounds for each job run."""
    return report.build_report_calendar(DataFolder(spark, data_dir).report_runs)
