"""Anomaly detection for days on which a segment's KPIs deviate from its baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    median,
    sqrt,
    struct,
    when,
)

from pickmetrics.functions.arithmetic import clamp, guarded_ratio, alias_columns
from pickmetrics.functions.parsing import finite
from pickmetrics.operators.history import is_idle
from pickmetrics.schemas import DAY_KEYS, HOURLY_KPIS

# Scale factors from median and mean absolute deviation to standard deviation, assuming normality.
_MEDIAN_ABS_DEV_TO_SD = 1.4826
_MEAN_ABS_DEV_TO_SD = 1.2533
# Z-scores are clamped to this magnitude, so it takes many outliers to flag a day.
_MAX_DEVIATION = 4.0
# An idle hour is anomalous if that hour is active on at least this fraction of days.
_NORMAL_ACTIVITY_THRESHOLD = 0.9


def detect_unusual_days(history_df: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Compute an anomaly score for every stored day against its segment's hourly baseline.

    The baseline is the median of each KPI and hour, and deviations are robust z-scores within that
    hour. Medians keep the anomalous days themselves from skewing the baseline. Every window
    partition holds one row per calendar day.

    Returns:
        One row per day and segment. ``silent_hours`` counts the hours that are stored as idle but
        normally active; these get the maximum deviation in every KPI. ``leading_metric`` is the KPI
        that deviated most, ``score`` its root mean square deviation (0 to 4), and
        ``leading_shift`` its mean deviation. ``is_unusual`` is true if the score is more than
        ``threshold`` robust standard deviations above the segment's median score.
    """
    keys = [*DAY_KEYS, "hour_from"]
    hourly_df = (
        history_df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*(avg(finite(col(name))).alias(name) for name in HOURLY_KPIS))
    )
    hour_window = Window.partitionBy("segment", "hour_from")
    activity_rate = avg((~is_idle()).cast("int")).over(hour_window)
    hourly_df = hourly_df.withColumn(
        "is_silent", is_idle() & (activity_rate >= _NORMAL_ACTIVITY_THRESHOLD)
    )
    z_scores_df = _standardize(hourly_df, HOURLY_KPIS, hour_window).withColumns(
        {
            name: clamp(col(name), -_MAX_DEVIATION, _MAX_DEVIATION)
            for name in HOURLY_KPIS
        }
    )

    daily_df = z_scores_df.groupBy(*DAY_KEYS).agg(
        count_if("is_silent").alias("silent_hours"),
        greatest(*map(_kpi_anomaly_score, HOURLY_KPIS)).alias("leading"),
    )
    score = coalesce("leading.score", lit(0.0))
    segment_window = Window.partitionBy("segment")
    return _standardize(
        daily_df.withColumn("excess", score), ["excess"], segment_window
    ).select(
        *DAY_KEYS,
        "silent_hours",
        col("leading.metric").alias("leading_metric"),
        col("leading.shift").alias("leading_shift"),
        score.alias("score"),
        (col("excess") > threshold).alias("is_unusual"),
    )


def _standardize(
    df: DataFrame, columns: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Replace each column with its robust z-score relative to the median over ``window``."""
    centred_df = df.withColumns(
        {name: col(name) - median(name).over(window) for name in columns}
    )

    def to_z_score(deviation: Column) -> Column:
        robust_std = median(F.abs(deviation)).over(window) * _MEDIAN_ABS_DEV_TO_SD
        # If most values are equal, the median absolute deviation is 0, so fall back to the mean.
        fallback_std = avg(F.abs(deviation)).over(window) * _MEAN_ABS_DEV_TO_SD
        return coalesce(
            guarded_ratio(deviation, robust_std),
            guarded_ratio(deviation, fallback_std),
            deviation,
        )

    return centred_df.withColumns({name: to_z_score(col(name)) for name in columns})


def _kpi_anomaly_score(name: str) -> Column:
    """Aggregate one KPI's deviations over a day into a struct that sorts by anomaly score."""
    deviation = when(col("is_silent"), _MAX_DEVIATION).otherwise(col(name))
    score = F.round(sqrt(avg(deviation * deviation)), 6)
    fields = {"score": score, "metric": lit(name), "shift": F.round(avg(name), 6)}
    return when(score.isNotNull(), struct(*alias_columns(fields)))
