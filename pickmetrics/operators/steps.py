"""Intermediate results of each report pipeline step, computed from the tables in a data folder.

Use these to trace an incorrect report value to the step that introduced it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from pickmetrics import schemas
from pickmetrics.operators import (
    compare,
    enrich,
    extract,
    history,
    kpis,
    normalize,
    report,
    tours,
)
from pickmetrics.operators.tallies import compute_kpis_by
from pickmetrics.schemas import DAY_KEYS
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.sources.tables import DataFolder

_ALL_SITES = Settings(all_sites=True)


def filter_valid_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw picks that pass every acceptance rule."""
    return extract.accepted_picks(DataFolder(spark, data_dir).picks)


def filter_pick_date(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Filter raw picks by date range. With no range, return all picks with an eight-digit date."""
    return extract.filter_picks_by_date(
        DataFolder(spark, data_dir).picks, first_day, last_day
    )


def project_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project accepted picks to the position columns, keeping duplicates."""
    return extract.project_pick_lines(filter_valid_picks(spark, data_dir))


def join_article_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accepted picks to the article master data, keeping duplicates."""
    articles = DataFolder(spark, data_dir).articles
    return extract.join_article_master(project_positions(spark, data_dir), articles)


def distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated positions, before nulls in text columns are filled."""
    folder = DataFolder(spark, data_dir)
    return extract.distinct_positions(folder.picks, folder.articles)


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position sheets with only their dates parsed."""
    return normalize.coerce_dates(DataFolder(spark, data_dir).position_sheets)


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position sheets with only their numeric columns parsed."""
    return normalize.coerce_numbers(DataFolder(spark, data_dir).position_sheets)


def fill_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position sheets with only the nulls in text columns filled."""
    return normalize.fill_text(DataFolder(spark, data_dir).position_sheets)


def tag_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag positions from all sites with their reporting segment."""
    folder = DataFolder(spark, data_dir)
    positions = extract.extract_positions(folder.picks, folder.articles, _ALL_SITES)
    return enrich.tag_segment(positions, _ALL_SITES)


def join_tour_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich positions with their tour's shelf meters and category."""
    folder = DataFolder(spark, data_dir)
    return tours.join_tour_lookup(folder.positions(), folder.lookup)


def filter_report_scope(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    segment: str = DEFAULTS.segment,
) -> DataFrame:
    """Filter positions from all sites to one segment and, optionally, one day."""
    return report.filter_report_scope(tag_segment(spark, data_dir), day, segment)


def fill_hour_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positions for each row of the hourly KPI table. Hours with no positions get null."""
    by_hour = DataFolder(spark, data_dir).detail().groupBy(*kpis.HOUR_KEYS)
    return kpis.fill_hour_spine(by_hour.agg(count("*").alias("positions")))


def count_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positions per day and area."""
    return _compute_area_kpis(spark, data_dir, "positions")


def null_safe_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean volume and picks per position by day and area, ignoring nulls."""
    return _compute_area_kpis(
        spark, data_dir, "volume_per_position", "picks_per_position"
    )


def avg_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean positions per container, pick list and stop by day and area."""
    size_kpis = ("positions_per_container", "positions_per_list", "positions_per_stop")
    return _compute_area_kpis(spark, data_dir, *size_kpis)


def avg_group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean container volume per day and area, ignoring containers with no volume."""
    return _compute_area_kpis(spark, data_dir, "volume_per_container")


def container_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean share of container capacity filled by each area per day."""
    return _compute_area_kpis(spark, data_dir, "utilization")


def flag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of opened packs per day and area, ignoring positions with a null flag."""
    return _compute_area_kpis(spark, data_dir, "unpacked_share")


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tour category's share per day and area, ignoring uncategorized positions."""
    share_kpis = ("key_account_share", "shuttle_share", "late_share")
    return _compute_area_kpis(spark, data_dir, *share_kpis, with_tours=True)


def history_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the history to the daily values used to compute baselines."""
    return history.build_history_overview(
        DataFolder(spark, data_dir).history(), schemas.BASELINE_KPIS
    )


def prior_day_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous calendar day's KPIs for every stored day."""
    return _select_baseline(spark, data_dir, "prior_day")


def month_to_date_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each KPI's month-to-date mean for every stored day."""
    return _select_baseline(spark, data_dir, "month_to_date")


def year_to_date_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each KPI's year-to-date mean for every stored day."""
    return _select_baseline(spark, data_dir, "year_to_date")


def prior_year_to_date_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each KPI's prior-year-to-date mean for every stored day."""
    return _select_baseline(spark, data_dir, "prior_year_to_date")


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary for all sites in export order."""
    detail = DataFolder(spark, data_dir).sources(with_tours=False).detail(_ALL_SITES)
    return report.sort_report(kpis.compute_daily_summary(detail), "summary")


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history log with all updates appended, before any rows are dropped."""
    folder = DataFolder(spark, data_dir)
    return history.append_history(folder.history_log, folder.history_updates)


def _compute_area_kpis(
    spark: SparkSession, data_dir: str, *names: str, with_tours: bool = False
) -> DataFrame:
    return compute_kpis_by(
        DataFolder(spark, data_dir).detail(with_tours), ("pick_date", "area"), names
    )


def _select_baseline(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    baselines = compare.history_baselines(DataFolder(spark, data_dir).history())
    return baselines.select(*DAY_KEYS, "metric", name)
