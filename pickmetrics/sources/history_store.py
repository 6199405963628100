"""KPI history store with one row per history ID, partitioned by month."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from pickmetrics import schemas
from pickmetrics.operators.history import VERSION_ORDER, keep_latest
from pickmetrics.session import with_sized_shuffle_partitions
from pickmetrics.sources.versioned import FolderRetention, TableLayout, VersionedTable

# The origin column records each row's source: 'text', 'stored', 'update' or 'run'.
_LAYOUT = TableLayout(
    schemas.build_schema(schemas.HISTORY_UPDATES, origin=schemas.TEXT)
)


class HistoryStore:
    """Reads and writes the history at a path. A missing store is treated as empty.

    Writes are atomic and idempotent, and rewrite only the affected months, so an interrupted job
    never leaves a partial update. Input DataFrames are evaluated more than once, so materialize
    them first if they are expensive to compute.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._layout = _LAYOUT
        self._own: FolderRetention | None = None

    def by_day(self, retention: FolderRetention | None = None) -> "HistoryStore":
        """Return a view of this store that rewrites only affected days, for frequent small writes."""
        store = HistoryStore(self.spark, self.path)
        store._layout, store._own = replace(_LAYOUT, period="day"), retention
        return store

    def table(self) -> VersionedTable:
        """Return the current table version, including ``origin``, ``batch_seq`` and ``row_no``."""
        return VersionedTable(self.spark, self.path, self._layout, self._own)

    def read(self) -> DataFrame:
        """Read the current snapshot of the full history."""
        return self.table().read().select(*schemas.HISTORY.names)

    def read_for_comparison(self, first_day: date, last_day: date) -> DataFrame:
        """Read only the months that can contribute to the baselines of the given report days."""
        years = range(first_day.year - 1, last_day.year + 1)
        month_starts = (
            date(year, month, 1) for year in years for month in range(1, 13)
        )
        months = [start.isoformat() for start in month_starts if start <= last_day]
        table = VersionedTable(self.spark, self.path, _LAYOUT)
        return table.read(months).select(*schemas.HISTORY.names)

    def upsert(self, hourly: DataFrame, **progress: Any) -> None:
        """Upsert recomputed hourly rows, fully replacing stored rows with the same ID.

        Each row inherits the batch number of the row it replaces, so only updates from a later
        batch can overwrite it.
        """
        df = hourly.drop(*VERSION_ORDER).withColumn("origin", lit("run"))
        self._save(df, ["is_new"], VERSION_ORDER, **progress)

    def merge_updates(self, updates: DataFrame) -> None:
        """Merge update batches, skipping rows superseded by a later batch or recomputation."""
        order = ["batch_seq", col("origin") == "run", "row_no", ~col("is_new")]
        self._save(updates.withColumn("origin", lit("update")), order)

    def adopt(self, history_log: DataFrame, legacy_df: DataFrame | None = None) -> None:
        """Import external history, inserting only IDs that are not already in the store.

        Both inputs are ordered by ``row_no``. The log takes precedence over legacy text file rows.
        """
        df = history_log.withColumn("origin", lit("stored"))
        if legacy_df is not None:
            df = df.unionByName(legacy_df.withColumn("origin", lit("text")))
        self._save(df, [~col("is_new"), col("origin") == "stored", "row_no"])

    def _save(
        self,
        df: DataFrame,
        order: Sequence[Column | str],
        inherited_columns: Sequence[str] = (),
        **progress: Any,
    ) -> None:
        table = self.table()
        incoming_df = schemas.conform(
            df, _LAYOUT.schema, "history rows", optional=VERSION_ORDER
        )
        affected_partitions = (
            _get_affected_partitions(table, incoming_df) if table.partitions else set()
        )
        candidates_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
            table.read(affected_partitions, small_splits=True).withColumn(
                "is_new", lit(False)
            )
        )
        latest_df = keep_latest(candidates_df, order, inherited_columns)
        table.replace(
            affected_partitions, with_sized_shuffle_partitions(latest_df), **progress
        )


def _get_affected_partitions(table: VersionedTable, incoming_df: DataFrame) -> set[str]:
    """Return the partitions of incoming rows and of stored rows with the same ID but another date.

    IDs are prefixed with their date, so file statistics let Spark skip nearly all other partitions.
    """
    incoming_partitions, min_id, max_id = incoming_df.agg(
        collect_set(table.partition_column()), F.min("history_id"), F.max("history_id")
    ).first()
    in_range_df = table.read().filter(col("history_id").between(min_id, max_id))
    other_partitions_df = in_range_df.filter(
        ~table.partition_column().isin(incoming_partitions)
    )
    matched_df = other_partitions_df.join(
        incoming_df.select("history_id").distinct(), "history_id", "left_semi"
    )
    return table.partitions_of(matched_df) | set(incoming_partitions)
