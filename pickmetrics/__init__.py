"""Order-picking KPIs on Spark: from raw picks to daily reports, a KPI history and comparisons."""

from pickmetrics.plans.daily import RunResult, run_daily
from pickmetrics.session import build_session
from pickmetrics.settings import Settings
from pickmetrics.sources.history_store import HistoryStore
from pickmetrics.sources.reports import ReportArchive
from pickmetrics.sources.tables import DataFolder, Sources

__all__ = [
    "DataFolder",
    "HistoryStore",
    "ReportArchive",
    "RunResult",
    "Settings",
    "Sources",
    "build_session",
    "run_daily",
]
