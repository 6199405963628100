"""Query entry points that run the audits on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from pickmetrics.audits import coverage, history, picks, replay
from pickmetrics.operators.history import current_history
from pickmetrics.operators.kpis import hourly_kpis, compute_summary_and_hourly
from pickmetrics.sources.tables import DataFolder
from pickmetrics.workspace import materialize


def decode_packed_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw picks per packed date and minute, and flag whether a report can select them."""
    return picks.decode_packed_stamps(DataFolder(spark, data_dir).picks)


def merged_pick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count picks the extract drops as duplicates or merges within a minute, per day and area."""
    return picks.merged_pick_audit(DataFolder(spark, data_dir).picks)


def booking_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the delay until picks are booked in the source system."""
    return picks.booking_delay_profile(DataFolder(spark, data_dir).picks)


def article_master_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return picked articles whose master data is missing, conflicting or invalid."""
    folder = DataFolder(spark, data_dir)
    return coverage.article_master_gaps(folder.picks, folder.articles)


def tour_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tour prefixes match the lookup and which lookup keys are unused."""
    folder = DataFolder(spark, data_dir)
    return coverage.tour_lookup_coverage(folder.positions(), folder.lookup)


def kpi_input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positions per day that the KPIs silently exclude or group under a blank ID."""
    return coverage.kpi_input_coverage(
        DataFolder(spark, data_dir).detail(with_tours=True)
    )


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the stored hourly KPIs and those recomputed from the picks.

    The log is filtered to the recomputed IDs first, so other segments and years are never sorted.
    """
    folder = DataFolder(spark, data_dir)
    recomputed = materialize(hourly_kpis(folder.detail(with_tours=True)), "hourly")
    filtered_log = folder.history_log.join(recomputed, "history_id", "left_semi")
    return history.history_reconciliation(recomputed, current_history(filtered_log))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of working days whose history needs a backfill."""
    return history.history_gaps(DataFolder(spark, data_dir).history())


def preview_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows that the pending updates would insert, change or blank out."""
    folder = DataFolder(spark, data_dir)
    return history.preview_history_upsert(folder.history(), folder.history_updates)


def baseline_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily KPI with the mean of its hourly values."""
    summary, hourly = compute_summary_and_hourly(DataFolder(spark, data_dir).detail())
    return history.baseline_bias(summary, hourly).drop("segment")


def replay_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each past run as of its start time and count the positions it missed."""
    folder = DataFolder(spark, data_dir)
    return replay.replay_report_runs(folder.report_runs, folder.picks, folder.articles)
