"""Summary KPIs aggregated over longer periods and broken down by finer dimensions."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    isnull,
    when,
)

from pickmetrics.functions.arithmetic import alias_columns, sum_columns
from pickmetrics.functions.kpis import kpi
from pickmetrics.functions.periods import month_start, running_periods
from pickmetrics.operators.tallies import aggregate_kpi_inputs
from pickmetrics.schemas import COMPARED_KPIS, SUMMARY_KPIS
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.workspace import materialize

_NEGLIGIBLE_EFFECT = 1e-9


def period_to_date_kpis(detail: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each day's month- and year-to-date KPIs over all positions, not by averaging days.

    Container and stop ids are reused, so they count once per day and daily aggregates are additive.
    An article is counted on the first day it is picked in the period.
    """
    day = col("pick_date")
    period_keys = ["period", "period_start"]
    daily = aggregate_kpi_inputs(detail, ["pick_date"], COMPARED_KPIS, settings).drop(
        "total_mask"
    )
    new_articles = (
        detail.groupBy(month_start(day), "article_id")
        .agg(F.min(day).alias("pick_date"))
        .select("article_id", day, running_periods(day))
        .groupBy(*period_keys, "article_id")
        .agg(F.min(day).alias("pick_date"))
        .groupBy(*period_keys, day)
        .agg(count("*").alias("articles"))
    )
    joined = daily.select("*", running_periods(day)).join(
        new_articles, [*period_keys, "pick_date"], "left"
    )

    period_window = Window.partitionBy(*period_keys).orderBy(day)
    measures = joined.drop("pick_date", *period_keys).columns
    cumulative = joined.withColumns(
        {name: F.sum(name).over(period_window) for name in measures}
    )
    kpis = {name: kpi(name, settings) for name in ("positions", *COMPARED_KPIS)}
    return cumulative.select(day, "period", *alias_columns(kpis), "articles")


def kpi_subtotals(detail: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the summary KPIs by month, area and tour category, with all subtotals.

    ``total_mask`` is a bitmask of the rolled-up dimensions: month (4), area (2) and category (1).
    Containers and stops count once per day, so only the four grouping sets of area and category
    need position-level data; monthly and overall totals are summed from the daily aggregates.
    """
    keys = ["pick_date", "area", "tour_category"]
    groupings = [
        ["pick_date", *a, *c]
        for a, c in product([["area"], []], [["tour_category"], []])
    ]
    daily = aggregate_kpi_inputs(detail, keys, SUMMARY_KPIS, settings, groupings)

    group_cols = ["total_mask", "area", "tour_category"]
    subtotals = (
        daily.withColumn("pick_month", month_start(col("pick_date")))
        .groupingSets(
            [["pick_month", *group_cols], group_cols], "pick_month", *group_cols
        )
        .agg(*sum_columns(daily.drop("total_mask", *keys).columns))
    )
    mask = col("total_mask") + when(isnull("pick_month"), 4).otherwise(0)
    kpis = {name: kpi(name, settings) for name in SUMMARY_KPIS}
    return subtotals.select(
        mask.alias("total_mask"), "pick_month", *keys[1:], *alias_columns(kpis)
    )


def volume_change_by_area(detail: DataFrame) -> DataFrame:
    """Decompose the day-over-day change in volume per position into per-area contributions.

    ``mix_effect`` is due to the change in the area's share of positions, ``rate_effect`` to the
    change in its mean volume. Summed over a day's areas, the two equal the total change.
    """
    keys = ["pick_date", "area"]
    volume_stats = detail.groupBy(*keys).agg(
        count("line_volume").alias("rows"), avg("line_volume").alias("mean")
    )
    areas = materialize(volume_stats.filter(col("rows") > 0), "areas")
    prior_areas = areas.select(
        date_add("pick_date", 1).alias("pick_date"),
        "area",
        col("rows").alias("prior_rows"),
        col("mean").alias("prior_mean"),
    )
    joined = areas.join(prior_areas, keys, "full").fillna(0, ["rows", "prior_rows"])
    daily_totals = joined.groupBy("pick_date").agg(
        F.sum("rows").alias("day_rows"), F.sum("prior_rows").alias("prior_day_rows")
    )
    # One row per calendar day is small enough to broadcast.
    comparable_days = broadcast(
        daily_totals.filter("day_rows > 0 AND prior_day_rows > 0")
    )

    share = col("rows") / col("day_rows")
    prior_share = col("prior_rows") / col("prior_day_rows")
    mean = coalesce("mean", "prior_mean")
    prior_mean = coalesce("prior_mean", "mean")
    metrics = {
        "share": share,
        "prior_share": prior_share,
        "mean_volume": mean,
        "prior_mean_volume": prior_mean,
        "mix_effect": _zero_if_negligible((share - prior_share) * prior_mean),
        "rate_effect": _zero_if_negligible(share * (mean - prior_mean)),
    }
    return joined.join(comparable_days, "pick_date").select(
        *keys, *alias_columns(metrics)
    )


def _zero_if_negligible(effect: Column) -> Column:
    return when(F.abs(effect) < _NEGLIGIBLE_EFFECT, 0.0).otherwise(effect)
