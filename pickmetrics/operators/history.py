"""Appends, deduplication and daily aggregation for the hourly KPI history.

A history *log* may hold several rows per ``history_id``; the one with the highest ``row_no`` is
current. *Updates* also carry a ``batch_seq`` and take precedence over every row in the log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from pickmetrics.functions.parsing import finite
from pickmetrics.operators.skew import SLICE_COLUMN, assign_range_slices
from pickmetrics.schemas import DAY_KEYS, HISTORY, HOURLY_KPIS

# Oldest first. Log rows have a null batch_seq, which sorts before every batch.
VERSION_ORDER = ("batch_seq", "row_no")


def keep_latest(
    df: DataFrame, order_by: Sequence[Column | str], max_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per history ID according to ``order_by``, preserving its nulls.

    Columns in ``max_columns`` take the ID's maximum value instead. Partial aggregation discards
    most rows of a heavily duplicated ID before the shuffle.
    """
    value_columns = [
        name for name in df.columns if name not in ("history_id", *max_columns)
    ]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("latest")
    latest_df = df.groupBy("history_id").agg(
        latest, *(F.max(name).alias(name) for name in max_columns)
    )
    return latest_df.select("history_id", "latest.*", *max_columns)


def current_history(log_df: DataFrame) -> DataFrame:
    """Return the current row for each history ID in a log."""
    return keep_latest(log_df, ["row_no"]).select(*HISTORY.names)


def append_history(log_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Union the log and updates by column name, setting ``origin`` to 'stored' or 'update'."""
    return log_df.withColumn("origin", lit("stored")).unionByName(
        updates_df.withColumn("origin", lit("update")), allowMissingColumns=True
    )


def upsert_history_rows(history_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Upsert ``recomputed_df`` into the history, matching on ``history_id``."""
    unchanged_df = history_df.join(recomputed_df, "history_id", "left_anti")
    return unchanged_df.select(*HISTORY.names).unionByName(
        recomputed_df.select(*HISTORY.names)
    )


def build_history_versions(log_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Build an audit trail of every row with its ``version_no``, ``is_current`` and ``changed``.

    A skewed ID may have too many versions to sort in one task. Versions are therefore numbered
    within range slices, and a per-slice summary supplies the row offset and boundary values for IDs
    that span several slices.
    """
    sliced_df = assign_range_slices(
        append_history(log_df, updates_df), ["history_id", *VERSION_ORDER]
    )
    kpi_values = struct(*HOURLY_KPIS)

    slice_window = Window.partitionBy("history_id").orderBy(SLICE_COLUMN)
    boundaries_df = (
        sliced_df.groupBy("history_id", SLICE_COLUMN)
        .agg(
            count("*").alias("rows"),
            max_by(kpi_values, struct(*VERSION_ORDER)).alias("last"),
        )
        .select(
            "history_id",
            SLICE_COLUMN,
            (F.sum("rows").over(slice_window) - col("rows")).alias("rows_before"),
            lag("last").over(slice_window).alias("figures_before"),
            lead(SLICE_COLUMN).over(slice_window).alias("next_slice"),
        )
        .filter((col("rows_before") > 0) | col("next_slice").isNotNull())
    )

    version_window = Window.partitionBy("history_id", SLICE_COLUMN).orderBy(
        *VERSION_ORDER
    )
    previous_values = coalesce(
        lag(kpi_values).over(version_window), col("figures_before")
    )
    is_last_in_slice = lead("origin").over(version_window).isNull()
    return sliced_df.join(boundaries_df, ["history_id", SLICE_COLUMN], "left").select(
        "origin",
        "row_no",
        "batch_seq",
        (row_number().over(version_window) + coalesce("rows_before", lit(0))).alias(
            "version_no"
        ),
        (is_last_in_slice & col("next_slice").isNull()).alias("is_current"),
        (~kpi_values.eqNullSafe(previous_values)).alias("changed"),
        *HISTORY.names,
    )


def build_history_overview(
    history_df: DataFrame, kpis: Sequence[str] = HOURLY_KPIS
) -> DataFrame:
    """Return the unweighted mean of each KPI's finite hourly values per day and segment."""
    means = [avg(finite(col(name))).alias(name) for name in kpis]
    return history_df.dropna(subset=DAY_KEYS).groupBy(*DAY_KEYS).agg(*means)


def compute_daily_values(
    history_df: DataFrame, kpis: Sequence[str] = HOURLY_KPIS
) -> DataFrame:
    """Unpivot the overview to one row per day, segment and ``metric``; ``value`` may be null."""
    return build_history_overview(history_df, kpis).unpivot(
        DAY_KEYS, tuple(kpis), "metric", "value"
    )


def is_idle() -> Column:
    """Return whether all nine KPIs of a history row are null."""
    return coalesce(*HOURLY_KPIS).isNull()
