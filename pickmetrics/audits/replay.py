"""Point-in-time replay of past report runs, using the data available when each one started."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from pickmetrics.functions.arithmetic import alias_columns, sum_columns
from pickmetrics.functions.kpis import kpi
from pickmetrics.operators.enrich import enrich_pick_lines
from pickmetrics.operators.extract import get_booked_pick_lines
from pickmetrics.operators.report import with_report_day
from pickmetrics.operators.skew import skew_join, add_running_sums
from pickmetrics.schemas import DAY_KEYS
from pickmetrics.settings import DEFAULTS, Settings

_POSITION_AGG_COLUMNS = ("positions", "volume", "with_volume")
_AGG_COLUMNS = (*_POSITION_AGG_COLUMNS, "container_id_filled")


def replay_report_runs(
    runs: DataFrame,
    picks: DataFrame,
    articles: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each run's booked positions and KPIs as of its start, and the positions it missed.

    Instead of joining runs to positions, both are unioned into one timeline per day and segment,
    and each run takes the running totals at its start time.
    """
    settings = replace(settings, all_sites=True)
    starts = with_report_day(runs).select(
        "run_id",
        "segment",
        col("report_day").alias("pick_date"),
        col("started_at").alias("at"),
    )
    detail = enrich_pick_lines(
        get_booked_pick_lines(picks, settings), articles, settings=settings
    )
    timeline = _aggregate_booking_deltas(detail, starts).unionByName(
        starts, allowMissingColumns=True
    )

    # Bookings have a null run_id, so they sort before a run with the same timestamp.
    deltas = {name: col(name) for name in _AGG_COLUMNS}
    snapshots = add_running_sums(timeline, DAY_KEYS, ["at", "run_id"], deltas).dropna(
        subset="run_id"
    )
    missed_positions = coalesce("positions_total", lit(0)) - col("positions")
    return snapshots.withColumn("container_id_volume", col("volume")).select(
        "run_id",
        "segment",
        col("pick_date").alias("report_day"),
        col("positions").alias("positions_seen"),
        missed_positions.alias("positions_missed"),
        *alias_columns(
            {
                name: kpi(name, settings)
                for name in ("volume_per_position", "utilization")
            }
        ),
    )


def _aggregate_booking_deltas(detail: DataFrame, starts: DataFrame) -> DataFrame:
    """Aggregate bookings into per-timestamp increments to each day's running totals.

    A container is counted at its first booking with a non-null volume. To keep the result small,
    all bookings before a day's first run share one timestamp, as do all after its last run.
    """
    run_bounds = starts.groupBy(*DAY_KEYS).agg(
        F.min("at").alias("first_run"),
        (F.max("at") + expr("INTERVAL 1 SECOND")).alias("after_runs"),
    )
    clamped_time = least(greatest("booked_at", "first_run"), "after_runs")
    bookings = skew_join(detail, run_bounds, DAY_KEYS).withColumns(
        {"at": clamped_time, "filled_at": when(isnotnull("line_volume"), clamped_time)}
    )
    grouping_sets = [[*DAY_KEYS, "at"], [*DAY_KEYS, "container_id"]]
    grouped = bookings.groupingSets(grouping_sets, *DAY_KEYS, "at", "container_id").agg(
        count("*").alias("positions"),
        F.sum("line_volume").alias("volume"),
        count("line_volume").alias("with_volume"),
        F.min("filled_at").alias("filled_at"),
    )
    is_container = isnull("at")
    deltas = {
        "container_id_filled": is_container.cast("long"),
        **{name: when(~is_container, col(name)) for name in _POSITION_AGG_COLUMNS},
    }
    return (
        grouped.select(
            *DAY_KEYS, coalesce("at", "filled_at").alias("at"), *alias_columns(deltas)
        )
        .dropna(subset="at")
        .groupBy(*DAY_KEYS, "at")
        .agg(*sum_columns(_AGG_COLUMNS))
    )
