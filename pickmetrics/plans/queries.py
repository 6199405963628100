"""Sandboxed runs of the batch jobs against a data directory.

Each function runs the real job with an isolated history store seeded from the directory's history,
writes all outputs to the shared scratch directory, and returns the results.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from pickmetrics import schemas
from pickmetrics.audits.exports import control_totals, export_inventory
from pickmetrics.audits.history import store_inventory
from pickmetrics.operators.history import build_history_versions
from pickmetrics.operators.queries import REPORT_DAY
from pickmetrics.plans import (
    archives,
    backfill,
    daily,
    late_days,
    multi_site,
    quarantine,
)
from pickmetrics.sources.history_store import HistoryStore
from pickmetrics.sources.reports import ReportArchive
from pickmetrics.sources.tables import DataFolder
from pickmetrics.workspace import scratch_path

# Default dates for the sandboxed runs.
RUN_DATE = REPORT_DAY + timedelta(days=1)
LAST_RUN = datetime.combine(RUN_DATE, time.min)
NOW = datetime(2024, 3, 11)
FIRST_DAY = date(2023, 12, 11)
LAST_DAY = date(2024, 3, 10)


def create_scratch_store(folder: DataFolder) -> HistoryStore:
    """Create a scratch history store seeded with the data directory's history."""
    store = HistoryStore(folder.spark, scratch_path(folder.spark, "history"))
    store.adopt(folder.history_log)
    return store


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job, including its report export, and return the updated history."""
    folder = DataFolder(spark, data_dir)
    store = create_scratch_store(folder)
    daily.run_daily(
        folder.sources(), run_date, store.path, scratch_path(spark, "reports")
    )
    return store.read()


def extended_report(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Export the seven-table report and return its row counts and control totals."""
    folder = DataFolder(spark, data_dir)
    archive = _create_scratch_archive(spark)
    daily.publish_day(
        folder.sources(), day, create_scratch_store(folder), archive, extended=True
    )
    return control_totals(archive.read_report(day))


def export_report_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every day's report and return row, blank cell and character counts per table."""
    folder = DataFolder(spark, data_dir)
    archive = _create_scratch_archive(spark)
    backfill.export_reports(folder.sources(), folder.history(), archive)
    return export_inventory(map(archive.read, archive.table_names()))


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates into the history store and return the updated history."""
    folder = DataFolder(spark, data_dir)
    store = create_scratch_store(folder)
    store.merge_updates(folder.history_updates)
    return store.read()


def append_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit trail of all logged and updated history rows."""
    folder = DataFolder(spark, data_dir)
    path = scratch_path(spark, "history-versions")
    versions = build_history_versions(folder.history_log, folder.history_updates)
    versions.write.parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Backfill a date range and return the updated history."""
    folder = DataFolder(spark, data_dir)
    store = create_scratch_store(folder)
    backfill.backfill_history(folder.sources(), first_day, last_day, store)
    return store.read()


def backfill_comparisons(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Export and return comparisons of each day in a range against the recomputed days before it."""
    folder = DataFolder(spark, data_dir)
    archive = _create_scratch_archive(spark)
    sources = folder.sources(with_tours=False)
    backfill.backfill_comparisons(
        sources, first_day, last_day, folder.history(), archive
    )
    return archive.read("comparison").select(*schemas.COMPARISON.names)


def rerun_late_days(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    last_run: datetime = LAST_RUN,
) -> DataFrame:
    """Recompute days that received picks since the last run and return the upserted history rows."""
    folder = DataFolder(spark, data_dir)
    return late_days.rerun_late_days(
        folder.sources(), create_scratch_store(folder), now, last_run
    )


def multi_site_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every site's history rows and tables, and return its daily KPIs and comparisons."""
    folder = DataFolder(spark, data_dir)
    tables_root = scratch_path(spark, "site-tables")
    return multi_site.run_all_sites(
        folder.sources(), create_scratch_store(folder), tables_root
    )


def migrate_history_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the log and legacy text history, and return control totals by month and segment."""
    folder = DataFolder(spark, data_dir)
    store = HistoryStore(spark, scratch_path(spark, "history"))
    lines_path = folder.path_of("history_lines")
    rejects_path = scratch_path(spark, "rejects")
    archives.migrate_history(folder.history_log, lines_path, store, rejects_path)
    return store_inventory(store.table().read())


def rebuild_history_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild history rows from the archived position sheets and return them."""
    folder = DataFolder(spark, data_dir)
    store = create_scratch_store(folder)
    return archives.rebuild_from_sheets(folder.position_sheets, folder.lookup, store)


def quarantine_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split picks into accepted and excluded, and return row counts by booking day and verdict."""
    picks = DataFolder(spark, data_dir).picks
    return quarantine.quarantine_picks(picks, scratch_path(spark, "judged-picks"))


def _create_scratch_archive(spark: SparkSession) -> ReportArchive:
    return ReportArchive(spark, scratch_path(spark, "reports"))
