"""Read and write queries over a data directory. All output goes to the shared scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pickmetrics.audits.exports import control_totals
from pickmetrics.functions.measures import tour_prefix
from pickmetrics.operators.queries import REPORT_DAY
from pickmetrics.operators.report import build_daily_report
from pickmetrics.operators.tours import get_valid_tours
from pickmetrics.sources.history_text import (
    import_history_lines,
    load_history,
    save_history,
)
from pickmetrics.sources.reports import ReportArchive
from pickmetrics.sources.tables import DataFolder
from pickmetrics.workspace import scratch_path, temporary_table


def read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid tour lookup rows with the raw pick count for each tour key."""
    folder = DataFolder(spark, data_dir)
    picks_by_tour_key = folder.picks.groupBy(tour_prefix(col("tour")).alias("tour_key"))
    pick_counts = picks_by_tour_key.agg(count("*").alias("pick_rows"))
    return (
        get_valid_tours(folder.lookup)
        .join(pick_counts, "tour_key", "left")
        .fillna({"pick_rows": 0})
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current history, or an empty DataFrame if the directory has none."""
    return DataFolder(spark, data_dir).history()


def read_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse legacy history lines into typed rows with a validation status; quarantine bad lines."""
    lines_path = DataFolder(spark, data_dir).path_of("history_lines")
    return import_history_lines(
        spark, lines_path, scratch_path(spark, "rejected-lines")
    )


def write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current history to Parquet and read it back."""
    path = scratch_path(spark, "history.parquet")
    save_history(DataFolder(spark, data_dir).history(), path)
    return load_history(spark, path)


def write_report_bundle(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Export one day's four report tables, read them back and return their control totals."""
    folder = DataFolder(spark, data_dir)
    archive = ReportArchive(spark, scratch_path(spark, "reports"))
    with temporary_table(
        folder.sources().checked().between(day, day).detail(), "detail"
    ) as detail:
        archive.export_day(
            day, {"detail": detail, **build_daily_report(detail, folder.history(), day)}
        )
    return control_totals(archive.read_report(day))
