"""Run the daily job for all sites and days at once, treating each site as its own segment."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pickmetrics import schemas
from pickmetrics.concurrency import side_by_side
from pickmetrics.operators.compare import compare_with_history, select_comparison_table
from pickmetrics.operators.kpis import compute_summary_and_hourly
from pickmetrics.operators.report import filter_report_scope
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.sources.history_store import HistoryStore
from pickmetrics.sources.tables import Sources
from pickmetrics.sources.versioned import TableLayout, VersionedTable
from pickmetrics.workspace import materialize_in_small_tasks

_TABLE_SCHEMAS = {
    "summary": schemas.SUMMARY,
    "hourly": schemas.HISTORY,
    "comparison": schemas.COMPARISON,
}


def run_all_sites(
    sources: Sources,
    store: HistoryStore,
    tables_root: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert each site's hourly rows into the history and write its KPI tables to ``tables_root``.

    The tables are Parquet, partitioned by month; partitioning by site and day would create millions
    of small files. Only the days and segments in this run are overwritten.

    Returns:
        All summary rows, compared with the history as it was before the run.
    """
    settings = replace(settings, all_sites=True)
    summary, hourly = compute_summary_and_hourly(
        sources.checked().detail(settings), settings=settings
    )
    compared = materialize_in_small_tasks(
        compare_with_history(summary, store.read()), "compared"
    )

    def write_table(name: str, df: DataFrame) -> None:
        _open_table(sources.spark, tables_root, name).exchange(df, df, schemas.DAY_KEYS)

    tables = {
        "summary": summary,
        "hourly": hourly,
        "comparison": select_comparison_table(compared),
    }
    write_jobs = [partial(write_table, name, df) for name, df in tables.items()]
    side_by_side(sources.spark, [partial(store.upsert, hourly), *write_jobs])
    return compared


def read_site_table(
    spark: SparkSession,
    tables_root: str,
    name: str,
    day: date | None = None,
    segment: str | None = None,
) -> DataFrame:
    """Read the 'summary', 'hourly' or 'comparison' table, optionally filtered by day and segment."""
    months = None if day is None else [day.replace(day=1).isoformat()]
    return filter_report_scope(
        _open_table(spark, tables_root, name).read(months), day, segment
    )


def _open_table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/{name}", TableLayout(_TABLE_SCHEMAS[name]))
