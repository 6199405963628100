"""Versioned Parquet tables with atomic commits.

Overwriting partitions in place leaves a partially written table if the job fails, and deletes files
that existing query plans still reference. Instead, each commit writes the affected partitions to a
new directory and then publishes a numbered manifest that maps each partition to its directory::

    <path>/data/<write id>/pick_month=<first day>/*.parquet
    <path>/data/<write id>/pick_month=<first day>/pick_day=<day>/*.parquet
    <path>/_versions/<number>.json

Batch jobs write monthly partitions. Streaming jobs write daily partitions, which override those
days' rows in the monthly partition until the month is rewritten.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trunc
from pyspark.sql.types import StructType

from pickmetrics.errors import ConcurrentWriteError, UnexpectedContentError
from pickmetrics.files import Location, OwnFolder
from pickmetrics.session import read_in_small_splits
from pickmetrics.sources.tables import empty_table

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionManifest:
    """A snapshot of a directory's latest JSON manifest, loaded at construction."""

    def __init__(self, location: Location) -> None:
        self._location = location
        self._number = self._latest_number()
        self.content: dict[str, Any] = {}
        if self._number > 0:
            self.content = location.read_json(*self._place_of(self._number))

    def publish(self, **changes: Any) -> None:
        """Commit the next manifest version, failing if a concurrent writer committed it first."""
        content = {**self.content, **changes}
        if not self._location.publish_json(content, *self._place_of(self._number + 1)):
            raise ConcurrentWriteError(
                f"{self._location.path} was changed by another writer"
            )
        self._number += 1
        self.content = content

    def _latest_number(self) -> int:
        """Find the latest version number.

        Versions are contiguous, so a binary search avoids listing a stream's many manifests.
        """

        def is_missing(version: int) -> bool:
            return not self._location.exists(*self._place_of(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    @staticmethod
    def _place_of(version: int) -> tuple[str, str]:
        return "_versions", f"{version:012d}.json"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partition granularity and the date column it is partitioned by."""

    schema: StructType
    period: Literal["day", "month"] = "month"
    column: str = "pick_date"


class FolderRetention:
    """Retention policy for the directories that a long-running job has both written and replaced.

    A superseded directory is retained for ``versions`` more commits so active readers can finish.
    """

    def __init__(self, versions: int) -> None:
        self._versions = versions
        self._folders: dict[str, tuple[OwnFolder, set[str]]] = {}
        self._replaced: deque[set[tuple[str, str]]] = deque()

    def note_change(
        self,
        write_dir: OwnFolder,
        written: Iterable[str],
        replaced: set[tuple[str, str]],
    ) -> None:
        """Record a commit and delete the directories whose retention has expired.

        ``written`` lists the partition paths under ``write_dir``, and ``replaced`` holds the
        (write ID, partition path) pairs that the commit superseded.
        """
        self._folders[write_dir.name] = write_dir, set(written)
        self._replaced.append(replaced)
        while len(self._replaced) > self._versions:
            for write_id, entry in self._replaced.popleft():
                if write_id in self._folders:
                    owned_dir, entries = self._folders[write_id]
                    owned_dir.remove(entry)
                    entries.remove(entry)
        for write_id in [
            name for name, (_, entries) in self._folders.items() if not entries
        ]:
            self._folders.pop(write_id)[0].remove()


class VersionedTable:
    """A table snapshot as of when this instance was created or last committed a write.

    A missing table reads as empty. Partitions are days or months, depending on the layout, and are
    identified by their start date. The calendar bounds their number, so partition values are safe
    to collect to the driver.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        retention: FolderRetention | None = None,
    ) -> None:
        self._spark = spark
        self._layout = layout
        self._own = retention
        self._location = Location(spark, path)
        self._note = VersionManifest(self._location)
        if not self._note.content and set(self._location.names()) - {
            "data",
            "_versions",
        }:
            raise UnexpectedContentError(
                f"{path} exists, but is not a table that these jobs keep"
            )

    @property
    def partitions(self) -> list[str]:
        """The monthly and daily partitions that have been written."""
        return sorted({*self._months, *self._days})

    @property
    def progress(self) -> dict[str, Any]:
        """Progress metadata committed by writers, such as the last applied batch ID."""
        return self._note.content.get("progress", {})

    def partition_column(self) -> Column:
        """Return an expression for each row's partition value."""
        return self._name_of(self._layout.period)

    def partitions_of(self, *dfs: DataFrame) -> set[str]:
        """Collect the distinct partition values of the given DataFrames."""
        partitions_df = dfs[0].select(self.partition_column())
        for df in dfs[1:]:
            partitions_df = partitions_df.union(df.select(self.partition_column()))
        return {row[0] for row in partitions_df.distinct().collect()}

    def read(
        self, partitions: Iterable[str] | None = None, small_splits: bool = False
    ) -> DataFrame:
        """Read the given partitions, or all by default. Later commits do not affect the result.

        Use ``small_splits`` for stages whose tasks buffer all of their input rows.
        """
        months, days = set(self._months), set(self._days)
        is_current = ~self._name_of("day").isin(days)
        if partitions is not None and self._layout.period == "month":
            requested = set(partitions)
            months, days = months & requested, {
                day for day in days if _to_month_partition(day) in requested
            }
        elif partitions is not None:
            fallback_days = set(partitions) - days
            months, days = months & set(
                map(_to_month_partition, fallback_days)
            ), days & set(partitions)
            is_current = self._name_of("day").isin(fallback_days)

        df = self._read(self._entries(months, ()), small_splits)
        if self._days or self._layout.period == "day":
            df = df.filter(is_current).union(
                self._read(self._entries((), days), small_splits)
            )
        return df

    def replace(
        self, partitions: Collection[str], df: DataFrame, **progress: Any
    ) -> None:
        """Overwrite the given partitions with ``df`` and record ``progress`` in the same commit."""
        is_daily = self._layout.period == "day"
        periods = ["month", "day"] if is_daily else ["month"]
        partition_cols = {f"pick_{period}": self._name_of(period) for period in periods}
        write_dir = Location(self._spark, self._location.join("data")).own_folder(
            self._layout.period
        )
        output_df = df.select(*self._layout.schema.names).withColumns(partition_cols)
        output_df.hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        ).parquet(write_dir.path, "append")

        entries = self._entries_of(write_dir.name)
        written = {entry.rpartition("=")[2]: write_dir.name for entry in entries}
        existing_months = {_to_month_partition(name) for name in self.partitions}
        if conflicts := sorted(
            p
            for p in written
            if p not in partitions and _to_month_partition(p) in existing_months
        ):
            raise ValueError(
                f"rows fall into partitions that are not being replaced: {conflicts}"
            )
        if is_daily:
            months = self._months
            days = self._days | dict.fromkeys(partitions) | written
        else:
            months = {
                month: write_id
                for month, write_id in self._months.items()
                if month not in partitions
            }
            months |= written
            days = {
                day: write_id
                for day, write_id in self._days.items()
                if _to_month_partition(day) not in partitions
            }

        previous_entries = self._entries(self._months, self._days)
        self._note.publish(folders=months, days=days, progress=self.progress | progress)
        if self._own is not None:
            self._own.note_change(
                write_dir, entries, previous_entries - self._entries(months, days)
            )

    def exchange(
        self,
        deletes: DataFrame,
        inserts: DataFrame,
        keys: Sequence[str],
        **progress: Any,
    ) -> None:
        """Atomically delete the rows that match ``deletes`` on ``keys`` and add ``inserts``."""
        affected_partitions = self.partitions_of(deletes, inserts)
        retained_df = self.read(affected_partitions).join(
            deletes, list(keys), "left_anti"
        )
        self.replace(
            affected_partitions,
            retained_df.unionByName(inserts.select(*retained_df.columns)),
            **progress,
        )

    def superseded_folders(self) -> list[str]:
        """List the directories that this version does not reference, for retention cleanup."""
        active_entries = self._entries(self._months, self._days)
        return [
            self._location.join("data", write_id, entry)
            for write_id in self._location.names("data")
            for entry in self._entries_of(write_id)
            if (write_id, entry) not in active_entries
        ]

    @property
    def _months(self) -> dict[str, str]:
        return self._note.content.get("folders", {})

    @property
    def _days(self) -> dict[str, str | None]:
        """The write ID of each daily partition, or ``None`` if the partition is empty."""
        return self._note.content.get("days", {})

    def _name_of(self, period: str) -> Column:
        day = col(self._layout.column).cast("date")
        period_start = day if period == "day" else trunc(day, period)
        return coalesce(period_start.cast("string"), lit(NULL_PARTITION))

    def _entries(
        self, months: Iterable[str], days: Iterable[str]
    ) -> set[tuple[str, str]]:
        """Resolve months and days to their current (write ID, relative partition path) pairs."""
        entries = {(self._months[month], f"pick_month={month}") for month in months}
        for day in filter(self._days.get, days):
            entries.add(
                (
                    self._days[day],
                    f"pick_month={_to_month_partition(day)}/pick_day={day}",
                )
            )
        return entries

    def _entries_of(self, write_id: str) -> list[str]:
        def list_partition_dirs(*parts: str) -> list[str]:
            names = self._location.names("data", write_id, *parts)
            return [name for name in names if name.startswith("pick_")]

        if write_id.startswith("day"):
            return [
                f"{month}/{day}"
                for month in list_partition_dirs()
                for day in list_partition_dirs(month)
            ]
        return list_partition_dirs()

    def _read(
        self, entries: Collection[tuple[str, str]], small_splits: bool
    ) -> DataFrame:
        if not entries:
            return empty_table(self._spark, self._layout.schema)
        paths = (self._location.join("data", *entry) for entry in sorted(entries))
        if small_splits:
            return read_in_small_splits(self._spark, *paths, schema=self._layout.schema)
        return self._spark.read.schema(self._layout.schema).parquet(*paths)


def _to_month_partition(partition: str) -> str:
    return partition if partition == NULL_PARTITION else f"{partition[:-2]}01"
