"""Metrics for evaluating a warehouse layout: article locations and picker walking distances."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from pickmetrics.functions.parsing import finite
from pickmetrics.operators.extract import accepted_picks, prepare_article_master
from pickmetrics.operators.skew import skew_join
from pickmetrics.settings import DEFAULTS, Settings

DOOR = "DOOR"

_LOCATION_KEYS = ["area", "rack", "bin"]
_WALK_KEYS = ["pick_date", "pick_list_id", "area"]
_LEG_KEYS = ["area", "from_rack", "to_rack"]


def article_bin_fit(
    picks: DataFrame,
    articles: DataFrame,
    bins: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each picked article's home bin and whether its pack ``fits`` (null if unknown).

    The home bin is the location where the article was picked on the most ``days``, with ties broken
    by name. For conflicting rows, the largest pack volume is compared with the smallest capacity.
    """
    locations = (
        _filter_complete_picks(picks, ["article_id", *_LOCATION_KEYS], settings)
        .groupBy("article_id", *_LOCATION_KEYS)
        .agg(count_distinct("pick_date").alias("days"))
    )
    home_bin = F.min(struct(-col("days"), *_LOCATION_KEYS, "days")).alias("home")
    home_bins = (
        locations.groupBy("article_id").agg(home_bin).select("article_id", "home.*")
    )

    pack_groups = (
        prepare_article_master(articles, settings)
        .filter(col("pack_volume") > 0)
        .groupBy("article_id")
    )
    bin_groups = bins.filter(finite(col("capacity")) >= 0).groupBy(*_LOCATION_KEYS)
    with_volume = home_bins.join(
        pack_groups.agg(F.max("pack_volume").alias("pack_volume")), "article_id", "left"
    )
    with_capacity = skew_join(
        with_volume,
        bin_groups.agg(F.min("capacity").alias("capacity")),
        _LOCATION_KEYS,
        "left",
    )
    fits = (col("pack_volume") <= col("capacity")).alias("fits")
    return with_capacity.select(
        "article_id", *_LOCATION_KEYS, "days", "pack_volume", "capacity", fits
    )


def pick_list_walks(
    picks: DataFrame, distances: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the round trip in ``meters`` from the door via all ``racks``, per pick list and area.

    Racks are visited in name order. Each leg uses the shortest distance listed for its direction.
    Legs without one fall back to the area's maximum distance and are counted in ``guessed_legs``.
    """
    visits = _filter_complete_picks(
        picks, ["pick_list_id", "area", "rack"], settings
    ).select(*_WALK_KEYS, "rack")
    window = Window.partitionBy(*_WALK_KEYS).orderBy("rack")
    inbound = struct(col("before").alias("from_rack"), col("rack").alias("to_rack"))
    return_leg = struct(col("rack").alias("from_rack"), lit(DOOR).alias("to_rack"))
    rack_legs = when(isnull("after"), array(inbound, return_leg)).otherwise(
        array(inbound)
    )
    adjacent = {
        "before": lag("rack", 1, DOOR).over(window),
        "after": lead("rack").over(window),
    }
    legs = (
        visits.distinct().withColumns(adjacent).select(*_WALK_KEYS, inline(rack_legs))
    )

    valid_distances = distances.filter(finite(col("meters")) >= 0)
    leg_distances = skew_join(
        legs,
        valid_distances.groupBy(*_LEG_KEYS).agg(F.min("meters").alias("way")),
        _LEG_KEYS,
        "left",
    )
    max_distances = valid_distances.groupBy("area").agg(
        F.max("meters").alias("longest")
    )
    return (
        skew_join(leg_distances, max_distances, ["area"], "left")
        .groupBy(*_WALK_KEYS)
        .agg(
            (count("*") - 1).alias("racks"),
            count_if(isnull("way")).alias("guessed_legs"),
            F.sum(coalesce("way", "longest", lit(0.0))).alias("meters"),
        )
    )


def _filter_complete_picks(
    picks: DataFrame, cols: Sequence[str], settings: Settings
) -> DataFrame:
    """Return accepted picks in which none of ``cols`` is null or an empty string."""
    return accepted_picks(picks, settings).filter(
        reduce(and_, (col(c) != "" for c in cols))
    )
