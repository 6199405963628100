"""Container utilization and the distribution of orders across containers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
)

from pickmetrics.analytics.components import connected_components
from pickmetrics.functions.arithmetic import total
from pickmetrics.functions.parsing import null_if_blank
from pickmetrics.operators.extract import accepted_picks
from pickmetrics.operators.skew import skew_join
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.workspace import materialize

# Container ids are reused, so they are only unique within a day.
CONTAINER_KEYS = ("pick_date", "container_id")


def container_fill(detail: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the daily load per container. As in the KPIs, blank ids count as one container."""
    return detail.groupBy(*CONTAINER_KEYS).agg(
        count("*").alias("positions"),
        count_if(isnull("line_volume")).alias("unknown_positions"),
        count_distinct("order_id").alias("orders"),
        F.sum("line_volume").alias("volume"),
        (F.sum("line_volume") / settings.container_litres).alias("utilization"),
    )


def order_container_spread(detail: DataFrame) -> DataFrame:
    """Return each order's date range, container count and containers shared with other orders.

    The shared count is the total minus the single-order containers, which avoids joining
    containers back to their orders.
    """
    grouped = (
        detail.filter(col("order_id") != "")
        .groupBy("order_id", *CONTAINER_KEYS)
        .agg(count("*").alias("positions"), F.sum("line_volume").alias("volume"))
    )
    order_parts = materialize(grouped, "order-parts")
    has_container = col("container_id") != ""
    unshared_containers = (
        order_parts.filter(has_container)
        .groupBy(*CONTAINER_KEYS)
        .agg(
            F.min("order_id").alias("order_id"), (count("*") == 1).alias("is_unshared")
        )
        .filter("is_unshared")
        .select("order_id", "is_unshared")
    )
    return (
        order_parts.unionByName(unshared_containers, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.sum("positions").alias("positions"),
            total("volume").alias("volume"),
            F.min("pick_date").alias("first_date"),
            F.max("pick_date").alias("last_date"),
            count_if(has_container).alias("containers"),
            (count_if(has_container) - count_if("is_unshared")).alias(
                "shared_containers"
            ),
        )
    )


def order_consolidation_groups(
    picks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group orders that are transitively connected through shared containers.

    The group id is the group's smallest order id. Each order is linked only to the smallest order
    id in its container, which yields the same connected components as linking all pairs.
    """
    distinct_parts = (
        accepted_picks(picks, settings)
        .filter(col("order_id") != "")
        .select(
            "order_id",
            "pick_date",
            null_if_blank(col("container_id")).alias("container_id"),
        )
        .distinct()
    )
    order_parts = materialize(distinct_parts, "order-parts")
    with_container = order_parts.dropna(subset="container_id")
    shared = (
        with_container.groupBy(*CONTAINER_KEYS)
        .agg(F.min("order_id").alias("first_order"), count("*").alias("orders"))
        .filter(col("orders") > 1)
    )
    edges = skew_join(with_container, shared, CONTAINER_KEYS).select(
        "first_order", "order_id"
    )

    components = connected_components(edges).withColumnRenamed("node", "order_id")
    groups = components.groupBy("component").agg(
        F.min("order_id").alias("group_id"), count("*").alias("group_orders")
    )
    orders = order_parts.select("order_id").distinct()
    return orders.join(
        skew_join(components, groups, ["component"]), "order_id", "left"
    ).select(
        "order_id",
        coalesce("group_id", "order_id").alias("group_id"),
        coalesce("group_orders", lit(1)).alias("group_orders"),
    )
