"""Daily summary KPIs, hourly KPIs, and hourly and area totals.

Day and segment are grouping keys, so the same call handles one report day or years of multi-site
data. The optional ``days`` argument holds ``pick_date`` and ``segment`` rows to include in the
output even if they have no positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from pickmetrics.functions.arithmetic import alias_columns, round_half_even, total
from pickmetrics.functions.kpis import kpi
from pickmetrics.functions.measures import history_key
from pickmetrics.functions.reuse import built_once
from pickmetrics.operators.tallies import aggregate_kpi_inputs
from pickmetrics.schemas import DAY_KEYS, HOURLY_KPI_PLACES, HOURLY_KPIS, SUMMARY_KPIS
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.workspace import materialize

HOUR_KEYS = (*DAY_KEYS, "pick_hour")


def compute_daily_summary(
    detail: DataFrame, days: DataFrame | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the eight summary KPIs per day and segment, over all hours, as metric/value rows."""
    aggregates = aggregate_kpi_inputs(
        detail, DAY_KEYS, SUMMARY_KPIS, settings, expected=days
    )
    return summary_from_aggregates(aggregates, settings)


def hourly_kpis(
    detail: DataFrame, days: DataFrame | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the nine rounded KPIs per day, segment and reported hour, as history rows."""
    aggregates = aggregate_kpi_inputs(
        detail, HOUR_KEYS, HOURLY_KPIS, settings, expected=days
    )
    return hourly_from_aggregates(aggregates, settings)


def compute_summary_and_hourly(
    detail: DataFrame, days: DataFrame | None = None, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Compute the summary and hourly tables in a single, eager pass over the detail rows.

    The summary cannot be rolled up from the hourly rows, because a container that spans several
    hours is counted in each of them.
    """
    kpis = (*SUMMARY_KPIS, *HOURLY_KPIS)
    combined = aggregate_kpi_inputs(
        detail, HOUR_KEYS, kpis, settings, [HOUR_KEYS, DAY_KEYS], expected=days
    )
    aggregates = materialize(combined, "tallies")
    is_daily_total = col("total_mask") == 1
    return (
        summary_from_aggregates(aggregates.filter(is_daily_total), settings),
        hourly_from_aggregates(aggregates.filter(~is_daily_total), settings),
    )


def summary_from_aggregates(
    aggregates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the summary table from aggregates per day and segment."""
    kpi_exprs = {name: kpi(name, settings).cast("double") for name in SUMMARY_KPIS}
    wide = aggregates.select(*DAY_KEYS, *alias_columns(kpi_exprs))
    return wide.unpivot(DAY_KEYS, SUMMARY_KPIS, "metric", "value")


def hourly_from_aggregates(
    aggregates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the hourly KPI table from aggregates per day, segment and hour."""
    kpi_exprs = {name: kpi(name, settings) for name in HOURLY_KPIS}
    hourly = round_kpis(
        aggregates.withColumns(kpi_exprs).select(*HOUR_KEYS, *kpi_exprs)
    )
    history_id = history_key(col("pick_date"), col("segment"), col("hour_from"))
    return fill_hour_spine(hourly, settings).select(history_id.alias("history_id"), "*")


def round_kpis(df: DataFrame) -> DataFrame:
    """Round the nine hourly KPIs to their stored number of decimal places."""
    return df.withColumns({name: _round_kpi(name) for name in HOURLY_KPIS})


def fill_hour_spine(hourly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Expand sparse hourly rows to one row per reported hour for each day and segment.

    Missing hours get null values. Hours outside the reporting range are dropped, but their day
    still appears. At most 24 rows are collected per group, and the input is scanned only once.
    """
    value_cols = [name for name in hourly.columns if name not in HOUR_KEYS]
    hour = col("pick_hour")
    entry = when(hour.between(0, settings.last_hour), struct(hour, struct(*value_cols)))
    days = hourly.groupBy(*DAY_KEYS).agg(
        map_from_entries(collect_list(entry)).alias("hours")
    )

    hour_spine = explode(sequence(lit(0), lit(settings.last_hour)))
    hour_from = col("hour_from")
    return (
        days.withColumn("hour_from", hour_spine)
        .withColumns(
            {"hour_to": hour_from + 1, "found": try_element_at("hours", hour_from)}
        )
        .select(*DAY_KEYS, "hour_from", "hour_to", "found.*")
    )


def compute_hourly_totals(detail: DataFrame) -> DataFrame:
    """Aggregate positions, quantity, volume, containers and orders per day and hour with picks."""
    keys = ("pick_date", "pick_hour")
    pre_aggregated = (
        detail.dropna(subset=keys)
        .groupBy(*keys, "container_id", "order_id")
        .agg(
            count("article_id").alias("positions"),
            F.sum("quantity").alias("quantity"),
            F.sum("line_volume").alias("volume"),
        )
    )
    return pre_aggregated.groupBy(*keys).agg(
        *(total(name).alias(name) for name in ("positions", "quantity", "volume")),
        count_distinct("container_id").alias("containers"),
        count_distinct("order_id").alias("orders"),
    )


def area_totals(detail: DataFrame) -> DataFrame:
    """Aggregate positions, quantity, picks and volume per day and storage area."""
    keys = ("pick_date", "area")
    return (
        detail.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            count("article_id").alias("positions"),
            total("quantity").alias("quantity"),
            total("picks").alias("picks"),
            total("line_volume").alias("volume"),
        )
    )


@built_once
def _round_kpi(name: str) -> Column:
    return round_half_even(col(name), HOURLY_KPI_PLACES[name])
