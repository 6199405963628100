"""Daily job that processes one day's picks, updates the history and exports the report."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Observation
from pyspark.sql.functions import count

from pickmetrics.functions.periods import report_day_for
from pickmetrics.operators.compare import kpi_comparison
from pickmetrics.operators.kpis import compute_summary_and_hourly
from pickmetrics.operators.report import (
    extended_report,
    filter_report_scope,
    build_report_days,
)
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.sources.history_store import HistoryStore
from pickmetrics.sources.reports import ReportArchive, stamp_of
from pickmetrics.sources.tables import Sources
from pickmetrics.workspace import temporary_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """Report day, extracted position count and output paths of a daily run."""

    report_day: date
    positions: int
    history_path: str
    report_path: str


def run_daily(
    sources: Sources,
    run_date: date,
    history_path: str,
    report_root: str,
    settings: Settings = DEFAULTS,
) -> RunResult:
    """Run the daily job for the day before ``run_date``, or for the previous Friday on a Monday."""
    store = HistoryStore(sources.spark, history_path)
    archive = ReportArchive(sources.spark, report_root)
    return publish_day(sources, report_day_for(run_date), store, archive, settings)


def publish_day(
    sources: Sources,
    day: date,
    store: HistoryStore,
    archive: ReportArchive,
    settings: Settings = DEFAULTS,
    extended: bool = False,
) -> RunResult:
    """Upsert a day's hourly rows into the history store, then export its report.

    The report contains the detail, summary, hourly and comparison tables. If ``extended`` is set,
    the seven-table report is exported instead. The sources are read once, so all tables are
    consistent even if new picks arrive during the run.
    """
    log.info("Reporting %s", day)
    extracted = sources.checked().between(day, day).detail(settings)
    observation = Observation()
    observed = extracted.observe(observation, count("*").alias("rows"))
    with temporary_table(observed, "detail") as detail:
        position_count = observation.get["rows"]
        log.info("Extracted %d positions", position_count)
        days = build_report_days(sources.spark, day, day, settings.segment)
        summary, hourly = compute_summary_and_hourly(detail, days, settings)
        store.upsert(hourly)

        if extended:
            report = extended_report(detail, summary, hourly, store.read())
        else:
            segment = None if settings.all_sites else settings.segment
            baseline_history = filter_report_scope(
                store.read_for_comparison(day, day), segment=segment
            )
            comparison = kpi_comparison(summary, baseline_history)
            report = dict(
                detail=detail, summary=summary, hourly=hourly, comparison=comparison
            )
        archive.export_day(day, report)

    result = RunResult(day, position_count, store.path, archive.path_of(stamp_of(day)))
    log.info(
        "Saved the history to %s and the report to %s", store.path, result.report_path
    )
    return result
