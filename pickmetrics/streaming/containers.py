"""Streaming alerts for containers that exceed their capacity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from pickmetrics.functions.arithmetic import sum_columns
from pickmetrics.schemas import DATE, DOUBLE, LONG, TEXT, build_schema
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.sources.appended import AppendOnlyTable
from pickmetrics.sources.versioned import FolderRetention, TableLayout, VersionedTable
from pickmetrics.streaming.detail import on_new_positions
from pickmetrics.streaming.feed import Feed, read_earlier_batches
from pickmetrics.workspace import temporary_table

_KEYS = ["pick_date", "container_id"]
_AMOUNTS = ["positions", "volume", "additions"]
_LOAD_SCHEMA = build_schema(
    pick_date=DATE, container_id=TEXT, positions=LONG, volume=DOUBLE
)
_ALERTS_LAYOUT = TableLayout(
    build_schema(_LOAD_SCHEMA, utilization=DOUBLE), period="day"
)


def start_overfull_alerts(
    feed: Feed, articles: DataFrame, alerts_path: str, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Start a query that upserts capacity alerts and deletes those resolved by a correction.

    Each batch appends its per-container load deltas to a table in the checkpoint directory. Only a
    container whose positive volumes alone exceed the capacity can have an alert to raise or clear,
    so all other containers are skipped when updating the alert table.
    """
    spark = articles.sparkSession
    capacity = settings.container_litres
    retention = FolderRetention(feed.versions)
    loads_table = AppendOnlyTable(
        spark, f"{feed.checkpoint}/loads", build_schema(_LOAD_SCHEMA, additions=DOUBLE)
    )

    def process_batch(detail: DataFrame, batch_id: int) -> None:
        with temporary_table(_compute_load_deltas(detail), "loads") as deltas:
            previous_deltas = read_earlier_batches(loads_table, deltas, batch_id).join(
                deltas, _KEYS, "left_semi"
            )
            totals = (
                previous_deltas.unionByName(deltas)
                .groupBy(*_KEYS)
                .agg(*sum_columns(_AMOUNTS))
            )
            with temporary_table(
                totals.filter(col("additions") > capacity), "alerts"
            ) as candidates:
                overfull = candidates.filter(col("volume") > capacity)
                alerts = overfull.withColumn("utilization", col("volume") / capacity)
                VersionedTable(spark, alerts_path, _ALERTS_LAYOUT, retention).exchange(
                    candidates, alerts, _KEYS
                )
            loads_table.add(str(batch_id), deltas)

    return on_new_positions(feed, "alerts", process_batch, articles, settings=settings)


def read_overfull_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Read the currently active alerts."""
    return VersionedTable(spark, alerts_path, _ALERTS_LAYOUT).read()


def _compute_load_deltas(detail: DataFrame) -> DataFrame:
    volume = col("line_volume")
    return (
        detail.filter(col("container_id") != "")
        .groupBy(*_KEYS)
        .agg(
            count("*").alias("positions"),
            F.sum(volume).alias("volume"),
            F.sum(when(volume > 0, volume)).alias("additions"),
        )
    )
