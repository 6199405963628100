"""Workload distribution by pick list, stop, tour and time of day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    sequence,
    sort_array,
    struct,
    try_element_at,
    weekday,
    when,
)

from pickmetrics.functions.arithmetic import alias_columns, sum_columns, total
from pickmetrics.functions.kpis import kpi, position_tallies
from pickmetrics.functions.measures import tour_prefix
from pickmetrics.functions.parsing import is_positive
from pickmetrics.functions.periods import month_start
from pickmetrics.functions.stamps import minute_of_day
from pickmetrics.sizing import is_large, num_tasks_for_files
from pickmetrics.workspace import materialize

HOURS_PER_DAY = 24

_LIST_PARTS = ["total", "container", "rack"]


def pick_list_workload(detail: DataFrame) -> DataFrame:
    """Compute the workload and duration of each pick list per day.

    Large inputs are repartitioned by pick list, with a partition count that scales with input size.
    Each task then streams its positions, keeping one entry per container and per rack of a list.
    """
    keys = ("pick_date", "pick_list_id")
    minute = minute_of_day(col("pick_hour"), col("pick_minute")).alias("minute")
    positions = detail.filter(col("pick_list_id") != "").select(
        *keys, "container_id", "area", "rack", "picks", "line_volume", minute
    )
    if is_large(positions):
        positions = positions.repartition(
            num_tasks_for_files(positions, copies=len(_LIST_PARTS)), *keys
        )

    # Two distinct counts would shuffle every position three more times, regardless of partitioning.
    agg_level = col("part")
    container = col("container_id")
    level_keys = {
        name: when(agg_level == "rack", col(name)) for name in ("area", "rack")
    }
    level_keys["container_id"] = when(agg_level == "container", container)
    is_total = agg_level == "total"
    partial_aggs = (
        positions.withColumn("part", explode(lit(_LIST_PARTS)))
        .groupBy(*keys, agg_level, *alias_columns(level_keys))
        .agg(
            count_if(is_total).alias("positions"),
            F.sum(when(is_total, col("picks"))).alias("picks"),
            F.sum(when(is_total, col("line_volume"))).alias("volume"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
        )
    )
    return partial_aggs.groupBy(*keys).agg(
        coalesce(F.sum("positions"), lit(0)).alias("positions"),
        total("picks").alias("picks"),
        total("volume").alias("volume"),
        count_if(container != "").alias("containers"),
        count_if(isnotnull("area") & isnotnull("rack")).alias("racks"),
        F.min("first_minute").alias("first_minute"),
        (F.max("last_minute") - F.min("first_minute") + 1).alias("minutes"),
    )


def stop_monthly_kpis(detail: DataFrame) -> DataFrame:
    """Compute each stop's monthly workload share, delivery days, pick lists and line-size KPIs."""
    aggs = position_tallies()
    per_list = detail.groupBy("pick_date", "stop_id", "stop_list_key").agg(
        *alias_columns(aggs)
    )
    day_bit = expr("shiftleft(1L, dayofmonth(pick_date))")
    grouped = per_list.groupBy(
        month_start(col("pick_date")).alias("pick_month"), "stop_id"
    ).agg(
        bit_count(bit_or(day_bit)).cast("long").alias("days"),
        count("*").alias("pick_lists"),
        *sum_columns(aggs),
    )
    kpis = ("volume_per_position", "picks_per_position", "unpacked_share")
    metrics = [
        "positions",
        "days",
        "pick_lists",
        *alias_columns({name: kpi(name) for name in kpis}),
    ]
    stops = materialize(grouped.select("pick_month", "stop_id", *metrics), "stops")

    # One row per calendar month is small enough to broadcast.
    totals = broadcast(
        stops.groupBy("pick_month").agg(F.sum("positions").alias("in_month"))
    )
    share = (col("positions") / col("in_month")).alias("month_share")
    return stops.join(totals, "pick_month").select(
        "pick_month", "stop_id", "positions", share, "days", "pick_lists", *kpis
    )


def tour_shelf_density(detail: DataFrame) -> DataFrame:
    """Compute daily workload by tour prefix, in total and per shelf meter from the tour lookup."""
    key = tour_prefix(col("tour")).alias("tour_key")
    meters = when(is_positive(col("shelf_meters")), col("shelf_meters"))
    return (
        detail.groupBy("pick_date", key, "tour_category", "shelf_meters")
        .agg(
            count("*").alias("positions"),
            count_distinct("stop_id").alias("stops"),
            total("picks").alias("picks"),
            total("line_volume").alias("volume"),
        )
        .withColumns(
            {f"{name}_per_meter": col(name) / meters for name in ("positions", "picks")}
        )
    )


def peak_load_windows(positions: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Find the busiest sliding window per day and area, breaking ties by earliest start.

    Positions are pre-aggregated by minute, so a window partition never exceeds 1,440 rows.
    """
    keys = ("pick_date", "area")
    minute = minute_of_day(col("pick_hour"), col("pick_minute")).alias("minute")
    counts = positions.groupBy(*keys, minute).count().dropna(subset="minute")
    sliding_window = (
        Window.partitionBy(*keys).orderBy("minute").rangeBetween(0, window_minutes - 1)
    )
    return (
        counts.withColumn("load", F.sum("count").over(sliding_window))
        .groupBy(*keys)
        .agg(
            max_by("minute", struct("load", -col("minute"))).alias("start_minute"),
            F.max("load").alias("peak_positions"),
            F.sum("count").alias("day_positions"),
        )
    )


def weekday_hour_profile(detail: DataFrame) -> DataFrame:
    """Compute mean, p90 and maximum workload per weekday and hour, counting idle hours as zero."""
    hour = col("pick_hour")
    positions = col("positions")
    observed = detail.groupBy("pick_date", hour).agg(
        struct(count("*").alias("positions"), total("picks").alias("picks")).alias(
            "load"
        )
    )
    map_entry = when(hour.between(0, HOURS_PER_DAY - 1), struct(hour, "load"))
    zero_filled = (
        observed.groupBy("pick_date")
        .agg(map_from_entries(collect_list(map_entry)).alias("loads"))
        .withColumn("pick_hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .withColumn("load", try_element_at("loads", hour))
        .select((weekday("pick_date") + 1).alias("weekday"), hour, "load.*")
        .fillna(0)
    )
    # The collected lists stay small: each weekday and hour has one value per calendar week.
    p90_rank = ceil(count("*") * 9 / 10).cast("int")
    return zero_filled.groupBy("weekday", hour).agg(
        count("*").alias("days"),
        avg(positions).alias("mean_positions"),
        avg("picks").alias("mean_picks"),
        element_at(sort_array(collect_list(positions)), p90_rank).alias(
            "p90_positions"
        ),
        F.max(positions).alias("max_positions"),
    )
