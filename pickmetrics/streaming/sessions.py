"""Gap-based sessionization of the scans on each pick list."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from pickmetrics.operators.extract import get_timestamped_picks
from pickmetrics.schemas import LONG, PICKS, TEXT, TIMESTAMP_NTZ, build_schema
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.sources.versioned import FolderRetention, TableLayout, VersionedTable
from pickmetrics.streaming.feed import Feed, is_batch_applied
from pickmetrics.workspace import temporary_table

SESSION_GAP = timedelta(minutes=10)

_SESSIONS_LAYOUT = TableLayout(
    build_schema(
        pick_list_id=TEXT,
        session_start=TIMESTAMP_NTZ,
        session_end=TIMESTAMP_NTZ,
        scans=LONG,
    ),
    period="day",
    column="session_end",
)


def start_pick_list_sessions(
    spark: SparkSession,
    feed: Feed,
    sessions_path: str,
    gap: timedelta = SESSION_GAP,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Start a query that maintains pick list sessions, each ending after ``gap`` without a scan.

    Spark's session windows require a watermark and would drop late scans. Instead, each new scan
    becomes a single-scan session that is merged with the existing sessions of its pick list.
    """
    scans = (
        get_timestamped_picks(feed.read(spark, PICKS), settings)
        .filter(col("pick_list_id") != "")
        .select("pick_list_id", col("picked_at").alias("session_start"))
        .distinct()
        .withColumns(
            {"session_end": col("session_start"), "scans": lit(1).cast("long")}
        )
    )
    retention = FolderRetention(feed.versions)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = VersionedTable(spark, sessions_path, _SESSIONS_LAYOUT, retention)
        if is_batch_applied(table, batch_id):
            return
        min_date = batch_df.agg(
            (F.min("session_start") - lit(gap)).cast("date")
        ).first()[0]
        existing = table.read(
            [day for day in table.partitions if min_date and day >= str(min_date)]
        )
        candidates = existing.join(
            batch_df.select("pick_list_id").distinct(), "pick_list_id", "left_semi"
        )
        with temporary_table(
            merge_sessions(candidates.unionByName(batch_df), gap), "fused"
        ) as merged:
            table.exchange(
                candidates, merged, ["pick_list_id", "session_start"], batch_id=batch_id
            )

    return feed.apply_changes(scans, "sessions", process_batch)


def read_pick_list_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    """Read all sessions, including those that are still open."""
    return VersionedTable(spark, sessions_path, _SESSIONS_LAYOUT).read()


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge sessions of the same pick list that overlap or are less than ``gap`` apart.

    The first pass merges within each day, where a pick list has at most one scan per second. The
    second merges the few remaining sessions across days. This keeps window partitions small, even
    for a pick list that stays active indefinitely.
    """
    with_day = sessions.withColumn("day", col("session_start").cast("date"))
    return _merge_sessions_by(
        _merge_sessions_by(with_day, ["pick_list_id", "day"], gap),
        ["pick_list_id"],
        gap,
    )


def _merge_sessions_by(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause", col("session_start") >= max_previous_end + lit(gap)
        )
        .withColumn("session_no", count_if("after_pause").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("scans").alias("scans"),
        )
        .select(*_SESSIONS_LAYOUT.schema.names)
    )
