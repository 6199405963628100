"""Entry points that run each analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pickmetrics.analytics import (
    affinity,
    articles,
    containers,
    estimates,
    periods,
    repacking,
    storage,
    trends,
    workload,
)
from pickmetrics.settings import Settings
from pickmetrics.sources.tables import DataFolder
from pickmetrics.workspace import scratch_path


def period_to_date_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact month-to-date and year-to-date KPIs for each day."""
    return periods.period_to_date_kpis(DataFolder(spark, data_dir).detail())


def kpi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary KPIs by month, area and tour category, with all subtotals."""
    return periods.kpi_subtotals(DataFolder(spark, data_dir).detail(with_tours=True))


def volume_change_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's contribution to the day-over-day change in volume per position."""
    return periods.volume_change_by_area(DataFolder(spark, data_dir).detail())


def pick_list_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the workload and duration of each pick list."""
    return workload.pick_list_workload(DataFolder(spark, data_dir).detail())


def stop_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs per stop."""
    return workload.stop_monthly_kpis(DataFolder(spark, data_dir).detail())


def tour_shelf_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily workload per meter of shelving for each tour prefix."""
    return workload.tour_shelf_density(
        DataFolder(spark, data_dir).detail(with_tours=True)
    )


def peak_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per day and area."""
    return workload.peak_load_windows(DataFolder(spark, data_dir).positions())


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and high workload levels per weekday and hour."""
    return workload.weekday_hour_profile(DataFolder(spark, data_dir).detail())


def container_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily load per container."""
    return containers.container_fill(DataFolder(spark, data_dir).detail())


def order_container_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's date range and container counts."""
    return containers.order_container_spread(DataFolder(spark, data_dir).detail())


def order_consolidation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders that are transitively connected through shared containers."""
    return containers.order_consolidation_groups(DataFolder(spark, data_dir).picks)


def container_repack_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the containers used per delivery with a bin-packing estimate of those needed."""
    return repacking.container_repack_estimate(DataFolder(spark, data_dir).detail())


def top_unpacked_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently unpacked articles per month and area."""
    return articles.top_unpacked_articles(DataFolder(spark, data_dir).detail())


def article_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all picked articles as fast, medium or slow movers."""
    return articles.article_abc_classes(DataFolder(spark, data_dir).positions())


def article_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article pairs that share at least three pick lists."""
    return affinity.article_pair_affinity(DataFolder(spark, data_dir).picks)


def segment_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments per month and KPI."""
    return trends.segment_monthly_ranking(DataFolder(spark, data_dir).history())


def smoothed_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed trends of each segment's daily KPIs."""
    return trends.smoothed_kpi_trend(DataFolder(spark, data_dir).history())


def kpi_outlier_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in stored hourly KPIs relative to the same hour in the previous four weeks."""
    return trends.kpi_outlier_hours(DataFolder(spark, data_dir).history())


def approx_period_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, then estimate period-to-date distinct orders, articles and stops."""
    path = scratch_path(spark, "daily-sketches")
    estimates.store_daily_sketches(DataFolder(spark, data_dir).picks, path)
    return estimates.approx_period_distincts(spark, path)


def approx_daily_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily container and stop KPIs for every site."""
    picks = DataFolder(spark, data_dir).picks
    return estimates.approx_daily_preview(picks, Settings(all_sites=True))


def approx_fill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of container utilization, line volume and picks."""
    return estimates.approx_fill_quantiles(DataFolder(spark, data_dir).detail())


def approx_frequent_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most frequent articles, with estimated counts."""
    return estimates.approx_frequent_articles(DataFolder(spark, data_dir).picks)


def article_bin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each picked article's home bin and whether its pack fits in it."""
    folder = DataFolder(spark, data_dir)
    return storage.article_bin_fit(folder.picks, folder.articles, folder.storage_bins)


def pick_list_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the walking distance in meters per pick list and storage area."""
    folder = DataFolder(spark, data_dir)
    return storage.pick_list_walks(folder.picks, folder.rack_distances)
