"""Source, trigger and checkpoint configuration for streaming jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pickmetrics.errors import UnexpectedContentError
from pickmetrics.files import path_exists
from pickmetrics.sources.appended import AppendOnlyTable
from pickmetrics.sources.versioned import VersionedTable
from pickmetrics.workspace import temporary_table

_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


@dataclass(frozen=True)
class Feed:
    """A Parquet file source consumed by a single streaming job.

    Attributes:
        path: The landing directory.
        checkpoint: A directory on shared storage, exclusive to this job. Reusing it resumes the
            job.
        interval: Trigger interval, such as '1 minute'. If unset, the job processes all available
            data and then stops.
        bytes_per_batch: Maximum input size per batch. A batch always reads at least one file.
        versions: Number of batches for which a directory that the job has written and replaced
            remains readable.
    """

    path: str
    checkpoint: str
    interval: str | None = None
    bytes_per_batch: int = 2**30
    versions: int = 30

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the landing directory as a streaming DataFrame."""
        reader = spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", self.bytes_per_batch
        )
        return reader.parquet(self.path)

    def has_run(self, spark: SparkSession, query_name: str) -> bool:
        """Return whether a checkpoint already exists for the named query."""
        return path_exists(spark, f"{self.checkpoint}/{query_name}")

    def append_to(
        self, stream: DataFrame, query_name: str, path: str, partition: str
    ) -> StreamingQuery:
        """Start appending a stream to a Parquet table with exactly-once semantics."""
        writer = (
            stream.writeStream.format("parquet")
            .partitionBy(partition)
            .option("path", path)
        )
        return self._start(stream.sparkSession, writer, query_name)

    def apply_changes(
        self,
        stream: DataFrame,
        query_name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start passing each batch's new and updated rows, and its ID, to ``process_batch``.

        The last batch may be replayed after a restart. Each batch is materialized so that
        ``process_batch`` can read it repeatedly and use adaptive query execution, which is disabled
        in the streaming query's session.
        """
        spark = stream.sparkSession

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_table(batch_df, query_name, reader=spark) as changes:
                process_batch(changes, batch_id)

        writer = stream.writeStream.outputMode("update").foreachBatch(on_batch)
        return self._start(spark, writer, query_name)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, query_name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # Changelog checkpointing makes frequent batches cheap, but every restart replays the log
        # row by row, so availableNow jobs checkpoint state snapshots instead.
        options = {
            **_STATE_STORE_OPTIONS,
            _CHANGELOG_SETTING: "true" if self.interval else "false",
        }
        with _with_default_options(spark, options):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.checkpoint}/{query_name}"
            )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to a table that tracks ``batch_id``."""
    last_batch_id = table.progress.get("batch_id", -1)
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise UnexpectedContentError(
            f"batch {batch_id} cannot follow batch {last_batch_id}: the table is of another checkpoint"
        )
    return batch_id == last_batch_id


def read_earlier_batches(
    table: AppendOnlyTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Read the rows appended by batches before ``batch_id`` for the pick dates in ``batch_df``."""
    days = [str(day) for (day,) in batch_df.select("pick_date").distinct().collect()]
    return (
        table.read(days).filter(col("portion").cast("long") < batch_id).drop("portion")
    )


@contextmanager
def _with_default_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset session options. Queries keep their startup values."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
