"""Pick throughput per storage area, in 60-minute windows that slide every 15 minutes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from pickmetrics.functions.arithmetic import total
from pickmetrics.functions.parsing import finite
from pickmetrics.functions.periods import month_start
from pickmetrics.operators.extract import get_timestamped_picks
from pickmetrics.schemas import (
    BOOKED_PICKS,
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.sources.versioned import FolderRetention, TableLayout, VersionedTable
from pickmetrics.streaming.feed import Feed

LATENESS_THRESHOLD = timedelta(hours=2)

_KEYS = ("window_start", "area")
_WINDOWS_LAYOUT = TableLayout(
    build_schema(
        window_start=TIMESTAMP_NTZ,
        area=TEXT,
        on_time_rows=LONG,
        late_rows=LONG,
        quantity=DOUBLE,
    ),
    period="day",
    column="window_start",
)


def start_area_throughput(
    spark: SparkSession,
    feed: Feed,
    windows_path: str,
    late_picks_path: str,
    lateness_threshold: timedelta = LATENESS_THRESHOLD,
    settings: Settings = DEFAULTS,
) -> list[StreamingQuery]:
    """Start two queries: one upserts window counts, the other appends late picks to a side table.

    Lateness is based on a pick's booking time rather than processing time.
    """
    is_late = col("booked_at") > col("picked_at") + lit(lateness_threshold)
    is_on_time = ~is_late.eqNullSafe(True)
    picks = get_timestamped_picks(feed.read(spark, BOOKED_PICKS), settings)

    window_counts = (
        picks.groupBy(window("picked_at", "60 minutes", "15 minutes"), "area")
        .agg(
            count_if(is_on_time).alias("on_time_rows"),
            count_if(is_late).alias("late_rows"),
            total(when(is_on_time, finite(col("quantity")))).alias("quantity"),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )
    late_picks = picks.filter(is_late).withColumn(
        "pick_month", month_start(col("pick_date"))
    )
    retention = FolderRetention(feed.versions)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        VersionedTable(spark, windows_path, _WINDOWS_LAYOUT, retention).exchange(
            batch_df, batch_df, _KEYS
        )

    return [
        feed.apply_changes(window_counts, "windows", process_batch),
        feed.append_to(
            late_picks, "late_picks", late_picks_path, partition="pick_month"
        ),
    ]


def read_area_throughput(spark: SparkSession, windows_path: str) -> DataFrame:
    """Read the current counts for all windows."""
    return VersionedTable(spark, windows_path, _WINDOWS_LAYOUT).read()
