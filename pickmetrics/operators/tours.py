"""Validate the manually maintained tour lookup and join it to positions."""

import logging
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, when

from pickmetrics import schemas
from pickmetrics.functions.measures import tour_prefix
from pickmetrics.functions.parsing import null_if_blank
from pickmetrics.workspace import materialize

log = logging.getLogger(__name__)

_KEYS_PER_MESSAGE = 100


def validate_lookup(lookup: DataFrame) -> DataFrame:
    """Deduplicate the lookup, adding a row count (``copies``) and validation status (``verdict``).

    The status is 'no_key' for a blank key, 'conflict' if a different row has the same key, and
    'ok' otherwise.
    """
    conformed = schemas.conform(
        lookup, schemas.TOUR_LOOKUP, "tour lookup", optional=["tour_category"]
    )
    deduplicated = conformed.groupBy(*schemas.TOUR_LOOKUP.names).agg(
        count("*").alias("copies")
    )
    status = (
        when(null_if_blank(col("tour_key")).isNull(), "no_key")
        .when(count("*").over(Window.partitionBy("tour_key")) > 1, "conflict")
        .otherwise("ok")
    )
    return deduplicated.withColumn("verdict", status)


def get_valid_tours(lookup: DataFrame) -> DataFrame:
    """Return the valid rows of a raw or validated lookup, with unique keys for enrichment."""
    return (
        _ensure_validated(lookup)
        .filter(col("verdict") == "ok")
        .select(*schemas.TOUR_LOOKUP.names)
    )


def get_conflicting_tour_keys(lookup: DataFrame) -> DataFrame:
    """Return the tour keys excluded from the join because their lookup rows conflict."""
    return (
        _ensure_validated(lookup)
        .filter(col("verdict") == "conflict")
        .select("tour_key")
        .distinct()
    )


def prepare_lookup(lookup: DataFrame | None) -> DataFrame | None:
    """Validate and materialize the lookup for reuse across a job, logging every conflicting key."""
    if lookup is None:
        return None
    validated = materialize(_ensure_validated(lookup), "tour-lookup")
    conflicting_keys = (
        row.tour_key for row in get_conflicting_tour_keys(validated).toLocalIterator()
    )
    while batch := sorted(islice(conflicting_keys, _KEYS_PER_MESSAGE)):
        log.warning("Tour keys refused for differing lookup rows: %s", ", ".join(batch))
    return validated


def join_tour_lookup(positions: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """Left join ``shelf_meters`` and ``tour_category`` on tour prefix; null if no valid row matches.

    The row count is preserved. Spark broadcasts the lookup if it is small enough.
    """
    if lookup is None:
        null_value = lit(None)
        return positions.withColumns(
            {
                "shelf_meters": null_value.cast("double"),
                "tour_category": null_value.cast("string"),
            }
        )
    join_condition = tour_prefix(col("tour")) == col("tour_key")
    return positions.join(get_valid_tours(lookup), join_condition, "left").drop(
        "tour_key"
    )


def _ensure_validated(lookup: DataFrame) -> DataFrame:
    is_validated = lookup.columns == [*schemas.TOUR_LOOKUP.names, "copies", "verdict"]
    return lookup if is_validated else validate_lookup(lookup)
