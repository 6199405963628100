"""Article rankings and ABC classification by picking workload."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, desc, lit, row_number, when

from pickmetrics.functions.arithmetic import total
from pickmetrics.functions.periods import month_start
from pickmetrics.operators.skew import add_running_sums


def top_unpacked_articles(detail: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequently unpacked articles per month and area.

    Spark applies the rank limit in each task before the shuffle, so large areas do not cause skew.
    """
    month = month_start(col("pick_date")).alias("pick_month")
    articles = (
        detail.filter(col("article_id") != "")
        .groupBy(month, "area", "article_id")
        .agg(
            count("*").alias("positions"),
            count_if("unpacked").alias("unpacked_positions"),
            total(when(col("unpacked"), col("picks"))).alias("unpacked_picks"),
        )
        .filter(col("unpacked_positions") > 0)
    )
    rank_window = Window.partitionBy("pick_month", "area").orderBy(
        desc("unpacked_positions"), "article_id"
    )
    rank = row_number().over(rank_window).alias("article_rank")
    ranked = articles.select("pick_month", "area", rank, *articles.columns[2:])
    return ranked.filter(col("article_rank") <= top_n)


def article_abc_classes(
    positions: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank articles by positions and classify each by the cumulative share ranked above it."""
    counts = (
        positions.filter(col("article_id") != "")
        .groupBy("article_id")
        .agg(count("*").alias("positions"))
    )
    ranked = add_running_sums(
        counts,
        group=[],
        order=[desc("positions"), "article_id"],
        amounts={"article_rank": lit(1), "covered": col("positions")},
    )
    cumulative_positions = col("covered")
    total_positions = col("covered_total")
    scaled_prior_positions = (cumulative_positions - col("positions")) * 100
    abc_class = (
        when(scaled_prior_positions < total_positions * a_percent, "A")
        .when(scaled_prior_positions < total_positions * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "article_id",
        "positions",
        "article_rank",
        (cumulative_positions / total_positions).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
