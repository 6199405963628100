"""Rankings, trends and outlier detection over the stored KPI history.

Window partitions hold one row per calendar day for time series, and one per segment for rankings.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    expr,
    lit,
    month,
    row_number,
    stddev_samp,
    unix_date,
    when,
    year,
)

from pickmetrics.functions.arithmetic import clamp
from pickmetrics.functions.parsing import finite
from pickmetrics.functions.periods import month_start
from pickmetrics.functions.stamps import integer_divide
from pickmetrics.operators.history import compute_daily_values
from pickmetrics.schemas import HOURLY_KPIS

# Monthly means that differ by no more than this share a rank.
_RANK_TOLERANCE = 1e-9
# Baselines with a standard deviation at or below this are treated as constant and flag no outliers.
_MIN_DEVIATION = 1e-6


def segment_monthly_ranking(history: DataFrame) -> DataFrame:
    """Rank segments by the monthly mean of each KPI and add the prior-year value."""
    monthly_means = (
        compute_daily_values(history)
        .dropna(subset="value")
        .groupBy(month_start(col("pick_date")).alias("pick_month"), "segment", "metric")
        .agg(count("*").alias("days"), avg("value").alias("month_value"))
    )
    # Use SQL because the Window API only accepts integer range bounds.
    count_at_or_below = expr(
        "count(*) OVER (PARTITION BY pick_month, metric ORDER BY month_value"
        f" RANGE BETWEEN UNBOUNDED PRECEDING AND {_RANK_TOLERANCE} FOLLOWING)"
    )
    segment_count = count("*").over(Window.partitionBy("pick_month", "metric"))
    same_month_window = Window.partitionBy("segment", "metric", month("pick_month"))
    prior_year_window = same_month_window.orderBy(year("pick_month")).rangeBetween(
        -1, -1
    )
    return monthly_means.withColumns(
        {
            "segment_rank": segment_count - count_at_or_below + 1,
            "prior_year_value": F.max("month_value").over(prior_year_window),
        }
    )


def smoothed_kpi_trend(history: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Compute each daily KPI's exponential moving average (EMA) with smoothing factor ``alpha``.

    The recurrence expands to a running sum with geometric weights. Those weights would underflow
    a double in a long series, so the sum is computed in blocks, and a short fold over each block's
    final value carries the result into later blocks.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")
    decay = 1 - alpha
    block_length = max(1, int(-100 / math.log10(decay)))

    series_window = Window.partitionBy("segment", "metric").orderBy("pick_date")
    block_window = Window.partitionBy("segment", "metric", "block").orderBy("pick_date")
    step = col("step")
    step_in_block = col("place")
    indexed = (
        compute_daily_values(history)
        .dropna(subset="value")
        .withColumn("step", row_number().over(series_window).cast("long"))
        .withColumn("block", integer_divide(step - 1, block_length))
        .withColumn("place", step - col("block") * block_length)
    )

    weight_at_block_end = F.pow(decay, block_length - step_in_block)
    weighted_value = when(step == 1, 1.0).otherwise(alpha) * col("value")
    block_ema = (
        F.sum(weighted_value * weight_at_block_end).over(block_window)
        / weight_at_block_end
    )
    block_end_values = collect_list(when(step_in_block == block_length, col("own")))
    carryover = aggregate(
        block_end_values.over(series_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
        lambda acc, end_value: acc * decay**block_length + end_value,
    )
    ema = col("own") + F.pow(decay, step_in_block) * carryover
    clamped_ema = clamp(
        ema, F.min("value").over(series_window), F.max("value").over(series_window)
    )
    return indexed.withColumn("own", block_ema).select(
        "segment", "metric", "pick_date", step, "value", clamped_ema.alias("smoothed")
    )


def kpi_outlier_hours(
    history: DataFrame,
    lookback_days: int = 28,
    min_samples: int = 5,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return hourly KPI values that are z-score outliers against the same hour on preceding days.

    The window is partitioned by segment, hour and KPI, so even the largest segment is spread over
    many partitions.
    """
    series_keys = ["segment", "hour_from"]
    value = col("value")
    mean = col("baseline_mean")
    stddev = col("baseline_sd")
    values = (
        history.dropna(subset=["pick_date", *series_keys])
        .unpivot(
            ["history_id", "pick_date", *series_keys], HOURLY_KPIS, "metric", "value"
        )
        .filter(finite(value).isNotNull())
        .withColumn("day_no", unix_date("pick_date"))
    )
    window = (
        Window.partitionBy(*series_keys, "metric")
        .orderBy("day_no")
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = values.select(
        "history_id",
        "metric",
        value,
        count("*").over(window).alias("baseline_count"),
        avg(value).over(window).alias("baseline_mean"),
        stddev_samp(value).over(window).alias("baseline_sd"),
    )
    has_valid_baseline = (col("baseline_count") >= min_samples) & (
        stddev > _MIN_DEVIATION
    )
    return with_baseline.filter(
        has_valid_baseline & (F.abs(value - mean) > z_threshold * stddev)
    )
