"""Validate raw picks and quarantine those that are excluded from reporting."""

import posixpath

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from pickmetrics.errors import UnexpectedContentError
from pickmetrics.files import Location, path_exists
from pickmetrics.operators.extract import acceptance_rules
from pickmetrics.session import without_write_sort
from pickmetrics.settings import DEFAULTS, Settings

ACCEPTED, EXCLUDED = "accepted", "excluded"


def validate_picks(picks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add a ``verdict`` column with the first acceptance rule each pick fails, or 'accepted'."""
    rules = acceptance_rules(settings)
    failures = [when(~rule.eqNullSafe(True), reason) for reason, rule in rules.items()]
    return picks.withColumn("verdict", coalesce(*failures, lit(ACCEPTED)))


def quarantine_picks(
    picks: DataFrame, root: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the picks and their verdicts to two tables in a new directory, in a single pass.

    The tables are ``<root>/outcome=accepted`` and ``<root>/outcome=excluded``. They are staged and
    moved into place only once both are complete, so an interrupted job is safe to retry.

    Returns:
        Counts of the written rows by booking day and verdict, with their share of the day's total.
    """
    spark = picks.sparkSession
    already_exists_error = UnexpectedContentError(f"{root} exists already")
    if path_exists(spark, root):
        raise already_exists_error
    outcome = when(col("verdict") == ACCEPTED, ACCEPTED).otherwise(EXCLUDED)
    validated_df = validate_picks(picks, settings)
    parent = Location(spark, posixpath.dirname(root.rstrip("/")) or ".")
    with parent.temporary_folder("_draft") as staging_path:
        staging = Location(spark, staging_path)
        writer = without_write_sort(validated_df.withColumn("outcome", outcome)).write
        writer.partitionBy("outcome").parquet(staging.join("picks"))
        partitions = [f"outcome={name}" for name in (ACCEPTED, EXCLUDED)]
        for missing_partition in set(partitions) - set(staging.names("picks")):
            validated_df.limit(0).write.parquet(
                staging.join("picks", missing_partition)
            )
        if not staging.move_unless_taken("picks", root):
            raise already_exists_error

    written_df = spark.read.schema(validated_df.schema).parquet(root)
    booked_day = col("booked_at").cast("date").alias("booked_day")
    counts = written_df.groupBy(booked_day, "verdict").agg(
        count("*").alias("pick_rows")
    )
    daily_total = F.sum("pick_rows").over(Window.partitionBy("booked_day"))
    return counts.withColumn("day_share", col("pick_rows") / daily_total)
