"""Coverage audits for missing master data or IDs that exclude positions from the KPIs."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, when

from pickmetrics.functions.measures import tour_prefix
from pickmetrics.functions.parsing import is_positive
from pickmetrics.operators.extract import accepted_picks, prepare_article_master
from pickmetrics.operators.tours import validate_lookup
from pickmetrics.settings import DEFAULTS, Settings


def article_master_gaps(
    picks: DataFrame, articles: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return picked articles whose master data is missing, conflicting or invalid.

    Both sides are aggregated to one row per article before the join.
    """
    pick_stats = (
        accepted_picks(picks, settings)
        .dropna(subset="article_id")
        .groupBy("article_id")
        .agg(
            count("*").alias("pick_rows"),
            F.min("pick_date").alias("first_date"),
            F.max("pick_date").alias("last_date"),
        )
    )
    has_volumes = is_positive(col("piece_volume")) & is_positive(col("pack_volume"))
    master_stats = (
        prepare_article_master(articles, settings)
        .groupBy("article_id")
        .agg(
            count("*").alias("master_rows"),
            every(is_positive(col("pack_size"))).alias("has_pack_size"),
            every(has_volumes).alias("has_volumes"),
        )
    )
    problem = (
        when(col("master_rows") == 0, "unknown")
        .when(col("master_rows") > 1, "conflicting")
        .when(~col("has_pack_size"), "bad_pack_size")
        .when(~col("has_volumes"), "bad_volume")
    )
    return (
        pick_stats.join(master_stats, "article_id", "left")
        .fillna({"master_rows": 0})
        .withColumn("problem", problem)
        .dropna(subset="problem")
        .select(
            "article_id",
            "problem",
            "master_rows",
            "pick_rows",
            "first_date",
            "last_date",
        )
    )


def tour_lookup_coverage(positions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Label tour prefixes and lookup keys as unused, missing, conflict, no_category or matched."""
    prefix_counts = positions.groupBy(tour_prefix(col("tour")).alias("tour_key")).agg(
        count("*").alias("positions")
    )
    lookup_counts = (
        validate_lookup(lookup)
        .dropna(subset="tour_key")
        .groupBy("tour_key")
        .agg(
            count("*").alias("lookup_rows"), count("tour_category").alias("categories")
        )
    )
    state = (
        when(col("positions") == 0, "unused")
        .when((col("lookup_rows") == 0) | (col("tour_key") == ""), "missing")
        .when(col("lookup_rows") > 1, "conflict")
        .when(col("categories") == 0, "no_category")
        .otherwise("matched")
    )
    joined = prefix_counts.join(lookup_counts, "tour_key", "full").fillna(0)
    return joined.select("tour_key", state.alias("state"), "positions", "lookup_rows")


def kpi_input_coverage(detail: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the positions per day that are excluded from a KPI or grouped under a blank ID."""
    hour = col("pick_hour")
    issue_conditions = {
        "no_volume": col("line_volume").isNull(),
        "no_picks": col("picks").isNull(),
        "no_unpacked": col("unpacked").isNull(),
        "no_category": col("tour_category").isNull(),
        "no_container": col("container_id") == "",
        "no_list": col("pick_list_id") == "",
        "no_stop": col("stop_id") == "",
        "outside_hours": hour.isNull() | (hour > settings.last_hour),
    }
    return detail.groupBy("pick_date").agg(
        count("*").alias("positions"),
        *(
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
        count_if(~reduce(or_, issue_conditions.values())).alias("complete"),
    )
