"""Approximate aggregates from mergeable sketches, which shuffle a few KB per group and task."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from pickmetrics import schemas
from pickmetrics.functions.arithmetic import alias_columns
from pickmetrics.functions.parsing import blank_if_null, null_if_blank
from pickmetrics.functions.periods import month_start, running_periods
from pickmetrics.operators.extract import accepted_picks, project_pick_lines
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.sources.versioned import TableLayout, VersionedTable
from pickmetrics.workspace import temporary_table

PERCENTILES = (10, 50, 90, 99)

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
# This many counters keep the frequency error below 0.04% of the total row count.
_TRACKED_ARTICLES = 10_000

_SKETCHED_IDS = {"orders": "order_id", "articles": "article_id", "stops": "stop_id"}
_SKETCH_LAYOUT = TableLayout(
    schemas.build_schema(
        pick_date=schemas.DATE, **dict.fromkeys(_SKETCHED_IDS, BinaryType())
    )
)


def store_daily_sketches(
    picks: DataFrame, path: str, settings: Settings = DEFAULTS
) -> None:
    """Upsert daily HyperLogLog sketches of orders, articles and stops, keyed by ``pick_date``."""
    sketches = [
        hll_sketch_agg(null_if_blank(col(column)), _HLL_BITS).alias(name)
        for name, column in _SKETCHED_IDS.items()
    ]
    daily = accepted_picks(picks, settings).groupBy("pick_date").agg(*sketches)
    with temporary_table(daily, "sketches") as staged:
        VersionedTable(picks.sparkSession, path, _SKETCH_LAYOUT).exchange(
            staged, staged, ["pick_date"]
        )


def approx_period_distincts(spark: SparkSession, path: str) -> DataFrame:
    """Estimate month- and year-to-date distinct orders, articles and stops from stored sketches."""
    daily_sketches = VersionedTable(spark, path, _SKETCH_LAYOUT).read()
    period_window = Window.partitionBy("period", "period_start").orderBy("pick_date")
    estimates = [
        hll_sketch_estimate(hll_union_agg(name).over(period_window)).alias(name)
        for name in _SKETCHED_IDS
    ]
    return daily_sketches.select("*", running_periods(col("pick_date"))).select(
        "pick_date", "period", count("*").over(period_window).alias("days"), *estimates
    )


def approx_daily_preview(picks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate positions, containers and stops per day and site, skipping the exact extract."""
    lines = project_pick_lines(accepted_picks(picks, settings))
    # xxhash64 skips nulls, so also hash a null flag for each column.
    columns = schemas.PICK_LINES.names
    hashes = {
        "positions": xxhash64(*columns, *map(isnull, columns)),
        "containers": xxhash64(blank_if_null(col("container_id"))),
        "stops": xxhash64(blank_if_null(col("stop_id"))),
    }
    estimates = {
        name: hll_sketch_estimate(hll_sketch_agg(name, _HLL_BITS)) for name in hashes
    }
    positions = col("positions")
    return (
        lines.withColumns(hashes)
        .groupBy("pick_date", "site")
        .agg(count("*").alias("pick_rows"), *alias_columns(estimates))
        .withColumn("positions_per_container", positions / col("containers"))
        .withColumn("positions_per_stop", positions / col("stops"))
    )


def approx_fill_quantiles(
    detail: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate monthly percentiles of container utilization, line volume and picks."""
    line_measures = detail.unpivot(
        "pick_date", ["line_volume", "picks"], "measure", "value"
    )
    # Filtering out blank ids would prevent the two union branches from reusing the same extract.
    volume = F.sum(when(col("container_id") != "", col("line_volume")))
    container_measures = (
        detail.groupBy("pick_date", "container_id")
        .agg((volume / settings.container_litres).alias("utilization"))
        .unpivot("pick_date", "utilization", "measure", "value")
    )
    fractions = [percent / 100 for percent in PERCENTILES]
    percentiles = arrays_zip(lit(list(PERCENTILES)), "estimates")
    return (
        line_measures.unionByName(container_measures)
        .groupBy(month_start(col("pick_date")).alias("pick_month"), "measure")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", inline(percentiles).alias("percent", "estimate"))
        .select("pick_month", "measure", "percent", "value_count", "estimate")
    )


def approx_frequent_articles(
    picks: DataFrame, min_share: float = 0.0045, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return articles estimated to account for at least ``min_share`` of a month's raw picks.

    The default includes every article with a true share of at least 0.5% and none below 0.4%.
    """
    top_k = _top_articles(int(1 / min_share) + 1)
    return (
        accepted_picks(picks, settings)
        .filter(col("article_id") != "")
        .groupBy(month_start(col("pick_date")).alias("pick_month"))
        .agg(count("*").alias("month_rows"), top_k.alias("top"))
        .select(
            "pick_month",
            "month_rows",
            inline("top").alias("article_id", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= col("month_rows") * min_share)
        .select("pick_month", "article_id", "month_rows", "estimated_rows")
    )


def _top_articles(k: int) -> Column:
    """Aggregate the ``k`` most frequent articles as structs of ``item`` and estimated ``count``."""
    limits = lit(k), lit(_TRACKED_ARTICLES)
    return call_function("approx_top_k", col("article_id"), *limits)
