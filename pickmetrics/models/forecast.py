"""Hourly position count forecasts per storage area."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    try_element_at,
)

from pickmetrics.workspace import materialize

_HOURS = 24
# At this position count, an area's hourly profile has the same weight as the warehouse-wide prior.
_PRIOR_POSITION_COUNT = 1000
# Days below this fraction of their weekday's median are excluded from weekday means as holidays.
_HOLIDAY_FRACTION = 0.25


def forecast_hourly_positions(
    positions_df: DataFrame, first_day: date, horizon_days: int = 7
) -> DataFrame:
    """Train on the days before ``first_day`` and forecast each area and hour from that day on.

    The forecast is the weekday's mean total, times the area's share of all positions, times the
    hour's share of the area's day. ``actual`` is the observed count, or 0 if the input has none.
    """
    keys = ["pick_date", "pick_hour", "area"]
    grouped = positions_df.filter(col("pick_hour").between(0, _HOURS - 1)).groupBy(
        *keys
    )
    counts_df = materialize(grouped.agg(count("*").alias("actual")), "counts")
    train_df = counts_df.filter(col("pick_date") < first_day)

    hourly_totals = dict(train_df.groupBy("pick_hour").agg(F.sum("actual")).collect())
    grand_total = max(sum(hourly_totals.values()), 1)
    global_profile = lit(
        [hourly_totals.get(hour, 0) / grand_total for hour in range(_HOURS)]
    )
    weekday_means = _mean_positions_by_weekday(train_df)
    daily_totals = lit([weekday_means.get(weekday, 0.0) for weekday in range(7)])

    hour = col("pick_hour")
    area_total = col("area_total")
    area_profile = map_from_entries(collect_list(struct(hour, "seen")))
    grid_df = (
        train_df.groupBy("area", hour)
        .agg(F.sum("actual").alias("seen"))
        .groupBy("area")
        .agg(F.sum("seen").alias("area_total"), area_profile.alias("curve"))
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("pick_date", date_add(lit(first_day), "ahead"))
        .withColumn("pick_hour", explode(sequence(lit(0), lit(_HOURS - 1))))
    )
    observed = coalesce(try_element_at("curve", hour), lit(0))
    hour_share = (observed + _PRIOR_POSITION_COUNT * global_profile[hour]) / (
        area_total + _PRIOR_POSITION_COUNT
    )
    predicted = (
        daily_totals[F.weekday("pick_date")] * (area_total / grand_total) * hour_share
    )
    return grid_df.join(counts_df, keys, "left").select(
        *keys, coalesce("actual", lit(0)).alias("actual"), predicted.alias("predicted")
    )


def _mean_positions_by_weekday(counts_df: DataFrame) -> dict[int, float]:
    """Return mean daily positions for each weekday with data (0 is Monday), excluding holidays."""
    daily_df = counts_df.groupBy("pick_date").agg(F.sum("actual").alias("total"))
    return dict(
        daily_df.withColumn("weekday", F.weekday("pick_date"))
        .withColumn("median", median("total").over(Window.partitionBy("weekday")))
        .filter(col("total") >= _HOLIDAY_FRACTION * col("median"))
        .groupBy("weekday")
        .agg(avg("total"))
        .collect()
    )
