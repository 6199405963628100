"""Multi-day backfill jobs. Each scans the picks once, regardless of the length of the range."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from pickmetrics.operators.compare import kpi_comparison
from pickmetrics.operators.enrich import enrich_positions
from pickmetrics.operators.extract import extract_positions
from pickmetrics.operators.history import upsert_history_rows
from pickmetrics.operators.kpis import hourly_kpis, compute_summary_and_hourly
from pickmetrics.operators.report import build_report_days, build_standard_report
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.sources.history_store import HistoryStore
from pickmetrics.sources.reports import ReportArchive
from pickmetrics.sources.tables import Sources
from pickmetrics.workspace import temporary_table


def backfill_history(
    sources: Sources,
    first_day: date,
    last_day: date,
    store: HistoryStore,
    settings: Settings = DEFAULTS,
) -> None:
    """Recompute the hourly rows for every calendar day in a range and write them in one upsert.

    Days without positions get rows with null KPIs, as they would in a daily run.
    """
    _check_range(first_day, last_day)
    days = build_report_days(sources.spark, first_day, last_day, settings.segment)
    detail = sources.checked().between(first_day, last_day).detail(settings)
    with temporary_table(hourly_kpis(detail, days, settings), "hourly") as hourly:
        store.upsert(hourly)


def backfill_comparisons(
    sources: Sources,
    first_day: date,
    last_day: date,
    history: DataFrame,
    archive: ReportArchive,
    settings: Settings = DEFAULTS,
) -> None:
    """Export the comparison for every calendar day in a range, matching daily runs in date order.

    All recomputed days are upserted into the history DataFrame at once. This is safe because a
    day's baselines depend only on earlier days. The stored history is not modified.
    """
    _check_range(first_day, last_day)
    days = build_report_days(sources.spark, first_day, last_day, settings.segment)
    detail = sources.checked().between(first_day, last_day).detail(settings)
    summary, hourly = compute_summary_and_hourly(detail, days, settings)
    comparison = kpi_comparison(summary, upsert_history_rows(history, hourly))
    export_dates = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    archive.export_days(export_dates, {"comparison": comparison})


def export_reports(
    sources: Sources,
    history: DataFrame,
    archive: ReportArchive,
    settings: Settings = DEFAULTS,
) -> list[date]:
    """Export the four-table report for every day with positions, and return those days.

    The positions are materialized rather than the full detail table, because the derived columns
    are cheaper to recompute than to store.
    """
    positions = extract_positions(sources.picks, sources.articles, settings)
    sorted_positions = positions.sortWithinPartitions("pick_date", "pick_list_id")
    with temporary_table(
        sorted_positions, "positions", compression="zstd"
    ) as staged_positions:
        detail = enrich_positions(staged_positions, sources.checked().lookup, settings)
        report = build_standard_report(detail, history, settings)
        export_dates = sorted(
            day for (day,) in report["summary"].select("pick_date").distinct().collect()
        )
        archive.export_days(export_dates, report)
    return export_dates


def _check_range(first_day: date, last_day: date) -> None:
    if last_day < first_day:
        raise ValueError(
            f"the last day, {last_day}, lies before the first, {first_day}"
        )
