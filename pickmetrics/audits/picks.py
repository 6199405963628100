"""Data profiling of the raw picks before the extract step cleans them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    struct,
    when,
)

from pickmetrics import schemas
from pickmetrics.functions import stamps
from pickmetrics.functions.arithmetic import total
from pickmetrics.operators.extract import (
    accepted_picks,
    date_packed,
    project_pick_lines,
    get_timestamped_picks,
)
from pickmetrics.operators.skew import add_running_sums
from pickmetrics.settings import DEFAULTS, Settings

DELAY_PERCENTILES = (50, 95, 99)
_SECONDS_PER_SLICE = 3600


def decode_packed_stamps(picks: DataFrame) -> DataFrame:
    """Count rows per packed date, hour and minute, and decode each packed date.

    A date that is only valid after padding is not ``reportable``, since no report day matches it.
    """
    packed_date = col("date_packed")
    packed_time = col("time_packed")
    counts = (
        picks.withColumn("date_packed", date_packed())
        .filter(packed_date > 0)
        .groupBy(
            packed_date,
            stamps.packed_hour(packed_time).alias("pick_hour"),
            stamps.packed_minute(packed_time).alias("pick_minute"),
        )
        .agg(count("*").alias("pick_rows"))
    )
    return counts.select(
        packed_date,
        "pick_hour",
        "pick_minute",
        stamps.padded_packed_date(packed_date).alias("pick_date"),
        stamps.packed_date(packed_date).isNotNull().alias("reportable"),
        "pick_rows",
    )


def merged_pick_audit(picks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the picks dropped as exact duplicates or merged within a minute, per day and area.

    Picks merged within a minute may have been separate picks, so the lost quantity is reported too.
    """
    lines = project_pick_lines(accepted_picks(picks, settings), "time_packed")
    # Wrap the time in a struct so that null counts as a distinct value.
    distinct_times = count_distinct(struct("time_packed"))
    line_counts = lines.groupBy(*schemas.PICK_LINES.names).agg(
        count("*").alias("copies"), (distinct_times - 1).alias("merges")
    )
    row_count = col("copies")
    merge_count = col("merges")
    return line_counts.groupBy("pick_date", "area").agg(
        F.sum(row_count).alias("pick_rows"),
        count("*").alias("distinct_picks"),
        F.sum(merge_count).alias("minute_merges"),
        F.sum(row_count - merge_count - 1).alias("plain_repeats"),
        total(col("quantity") * merge_count).alias("merged_quantity"),
    )


def booking_delay_profile(picks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute exact daily percentiles of the delay between a pick and its booking, in seconds.

    Percentiles come from a cumulative count over distinct delays, so no task holds a whole day.
    """
    booked_at = col("booked_at")
    delay = col("delay")
    elapsed = booked_at - col("picked_at")
    delay_counts = (
        get_timestamped_picks(picks.filter(booked_at.isNotNull()), settings)
        .groupBy(
            "pick_date",
            floor(elapsed.cast("decimal(18, 6)")).cast("long").alias("delay"),
        )
        .agg(
            count("*").alias("rows"),
            count_if(booked_at.cast("date") > col("pick_date")).alias("later_day"),
        )
    )
    cumulative_counts = add_running_sums(
        delay_counts,
        group=["pick_date"],
        order=[delay],
        amounts={"covered": col("rows"), "booked_later": col("later_day")},
        slice_of=stamps.integer_divide(delay, _SECONDS_PER_SLICE),
    )
    cumulative_rows = col("covered")
    day_rows = col("covered_total")
    percentiles = [
        F.min(when(cumulative_rows * 100 >= day_rows * percent, delay)).alias(
            f"delay_p{percent}"
        )
        for percent in DELAY_PERCENTILES
    ]
    return cumulative_counts.groupBy("pick_date").agg(
        F.max(cumulative_rows).alias("pick_rows"),
        *percentiles,
        F.max(delay).alias("delay_max"),
        F.max("booked_later").alias("booked_later_day"),
    )
