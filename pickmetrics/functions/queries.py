"""Diagnostic queries over a data directory that show each scalar expression with its inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pickmetrics.functions import arithmetic, measures, periods, stamps
from pickmetrics.functions.arithmetic import alias_columns
from pickmetrics.operators import extract, kpis
from pickmetrics.operators.compare import history_baselines
from pickmetrics.operators.tallies import compute_kpis_by
from pickmetrics.schemas import DAY_KEYS, HOURLY_KPIS
from pickmetrics.sources.tables import DataFolder

_POSITION_KEYS = ("pick_date", "article_id")


def business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default report day for each job run."""
    run_date = col("started_at").cast("date")
    date_columns = {
        "run_date": run_date,
        "business_date": periods.business_date(run_date),
    }
    return DataFolder(spark, data_dir).report_runs.select(
        "run_id", *alias_columns(date_columns)
    )


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison period bounds for each day and segment in the history log."""
    days_df = (
        DataFolder(spark, data_dir).history_log.select(*DAY_KEYS).dropna().distinct()
    )
    return days_df.withColumns(periods.period_bounds(col("pick_date")))


def parse_packed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw picks by packed date and add the parsed date."""
    counts_df = _count_picks_by(spark, data_dir, "date_packed")
    return counts_df.withColumn(
        "pick_date", stamps.padded_packed_date(extract.date_packed())
    )


def split_packed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw picks by packed time and add the parsed hour and minute."""
    packed = col("time_packed")
    parts = {
        "pick_hour": stamps.packed_hour(packed),
        "pick_minute": stamps.packed_minute(packed),
    }
    return _count_picks_by(spark, data_dir, "time_packed").withColumns(parts)


def level_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw picks by level code and add the pieces per pick."""
    counts_df = _count_picks_by(spark, data_dir, "level_code")
    return counts_df.withColumn("level_value", measures.level_value(col("level_code")))


def tour_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw picks by tour and add the join key for the tour lookup."""
    counts_df = _count_picks_by(spark, data_dir, "tour")
    return counts_df.withColumn("tour_key", measures.tour_prefix(col("tour")))


def composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's two composite keys with their input columns."""
    input_cols = ("container_id", "order_id", "stop_id", "pick_list_id")
    detail_df = DataFolder(spark, data_dir).detail()
    return detail_df.select(*input_cols, "container_order_key", "stop_list_key")


def line_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's volume with its input columns."""
    input_cols = ("quantity", "pack_size", "piece_volume", "pack_volume")
    return (
        DataFolder(spark, data_dir)
        .detail()
        .select(*_POSITION_KEYS, *input_cols, "line_volume")
    )


def pick_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's pick count with its input columns."""
    input_cols = ("quantity", "pack_size", "level_value")
    return (
        DataFolder(spark, data_dir)
        .detail()
        .select(*_POSITION_KEYS, *input_cols, "picks")
    )


def unpacked_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's opened-pack flag with its input columns."""
    input_cols = ("pack_size", "level_value")
    return (
        DataFolder(spark, data_dir)
        .detail()
        .select(*_POSITION_KEYS, *input_cols, "unpacked")
    )


def history_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history log row's ID and the ID expected from its day, segment and hour."""
    expected_id = measures.history_key(
        col("pick_date"), col("segment"), col("hour_from")
    )
    log_df = DataFolder(spark, data_dir).history_log
    return log_df.select("row_no", "history_id", expected_id.alias("expected_id"))


def round_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rounded KPIs for all hours with positions, even those outside the hourly matrix."""
    detail_df = DataFolder(spark, data_dir).detail(with_tours=True)
    return kpis.round_kpis(compute_kpis_by(detail_df, kpis.HOUR_KEYS, HOURLY_KPIS))


def guarded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article master row's pack volume per piece, or null if pack size is null or 0."""
    per_piece = arithmetic.guarded_ratio(col("pack_volume"), col("pack_size"))
    master_df = extract.prepare_article_master(DataFolder(spark, data_dir).articles)
    return master_df.select(
        "article_id", "pack_volume", "pack_size", per_piece.alias("per_piece")
    )


def relative_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored daily value's relative change from the previous calendar day."""
    change = arithmetic.relative_change(col("value"), col("prior_day"))
    baselines_df = history_baselines(DataFolder(spark, data_dir).history())
    return baselines_df.select(
        *DAY_KEYS, "metric", "value", "prior_day", change.alias("change")
    )


def _count_picks_by(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return (
        DataFolder(spark, data_dir)
        .picks.groupBy(column)
        .agg(count("*").alias("pick_rows"))
    )
