"""Report exports, stored as CSV with a header and partitioned by day and table::

    <root>/report_stamp=20240305/report_table=summary/*.csv

A day is removed from the manifest's list of finished reports before its files are modified, and
added back once all its tables are written, so an interrupted export is never treated as complete.
"""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from pickmetrics import schemas
from pickmetrics.concurrency import side_by_side
from pickmetrics.errors import UnexpectedContentError, IncompleteReportError
from pickmetrics.files import Location
from pickmetrics.functions.periods import report_stamp
from pickmetrics.functions.stamps import pack_date
from pickmetrics.operators.report import ROW_ORDER, Report, sort_report
from pickmetrics.session import without_write_sort
from pickmetrics.sizing import is_large
from pickmetrics.sources.delimited import lossless_csv_reader, csv_writer
from pickmetrics.sources.tables import empty_table, save_in_place
from pickmetrics.sources.versioned import VersionManifest

_PARTITION_SCHEMA = schemas.build_schema(
    report_stamp=schemas.TEXT, report_table=schemas.TEXT
)


def stamp_of(day: date) -> str:
    """Format a date as a ``yyyyMMdd`` report stamp."""
    return str(pack_date(day))


class ReportArchive:
    """Reports with the same schemas under one root. Re-exporting a day overwrites only that day."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._root = Location(spark, root)

    def path_of(self, stamp: str, table: str | None = None) -> str:
        """Return the directory of a report, or of one of its tables."""
        report_dir = self._root.join(f"report_stamp={stamp}")
        return report_dir if table is None else f"{report_dir}/report_table={table}"

    def finished(self) -> list[str]:
        """Return the stamps of all complete reports."""
        return VersionManifest(self._root).content.get("finished", [])

    def table_names(self) -> list[str]:
        """Return the names of the tables that every report in this archive contains."""
        return list(VersionManifest(self._root).content.get("tables", {}))

    def export_day(self, day: date, report: Report) -> None:
        """Export the tables, unfiltered, as the report for one day."""
        stamp = stamp_of(day)

        def write_table(name: str, table: DataFrame) -> None:
            output_df = sort_report(table, name) if name in ROW_ORDER else table
            save_in_place(self.spark, csv_writer(output_df), self.path_of(stamp, name))

        self._export({stamp}, report, write_table)

    def export_days(self, days: Collection[date], report: Report) -> None:
        """Export one report for each of the given days, splitting the tables by ``pick_date``.

        Each table is written in a single job, regardless of the number of days. A large detail
        table is not shuffled: each task writes one file per day in its partition.
        """
        stamps = set(map(stamp_of, days))

        def write_table(name: str, table: DataFrame) -> None:
            stamped_df = table.withColumn(
                "report_stamp", report_stamp(col("pick_date"))
            )
            stamped_df = stamped_df.filter(col("report_stamp").isin(stamps))
            written_stamps = self._overwrite_days(stamped_df, name)
            # Write a header-only file for empty days to clear stale rows from earlier exports.
            for stamp in sorted(stamps - written_stamps):
                save_in_place(
                    self.spark, csv_writer(table.limit(0)), self.path_of(stamp, name)
                )

        self._export(stamps, report, write_table)

    def read_report(self, day: date) -> Report:
        """Read all tables of one day's report."""
        return {name: self.read(name, [day]) for name in self.table_names()}

    def read(self, table: str, days: Collection[date] | None = None) -> DataFrame:
        """Read one table from the given days' reports, or from all finished reports by default.

        The result includes the partition columns ``report_stamp`` and ``report_table``. Empty
        fields are read as null.
        """
        manifest = VersionManifest(self._root).content
        finished = set(manifest.get("finished", []))
        stamps = finished if days is None else set(map(stamp_of, days))
        if unfinished := sorted(stamps - finished):
            raise IncompleteReportError(
                f"no finished report for {', '.join(unfinished)}"
            )
        if table not in manifest.get("tables", {}):
            raise IncompleteReportError(
                f"no table '{table}' was exported to {self._root.path}"
            )

        schema = schemas.build_schema(
            StructType.fromJson(manifest["tables"][table]), _PARTITION_SCHEMA
        )
        if not stamps:
            return empty_table(self.spark, schema)
        paths = [self.path_of(stamp, table) for stamp in sorted(stamps)]
        reader = lossless_csv_reader(self.spark).schema(schema)
        return reader.load(paths, basePath=self._root.path)

    def _export(
        self,
        stamps: set[str],
        report: Report,
        write_table: Callable[[str, DataFrame], None],
    ) -> None:
        manifest = VersionManifest(self._root)
        table_schemas = {
            name: schemas.to_nullable_schema(table.schema).jsonValue()
            for name, table in report.items()
        }
        if manifest.content.get("tables", table_schemas) != table_schemas:
            raise UnexpectedContentError(
                f"{self._root.path} holds reports of another kind"
            )

        manifest.publish(
            tables=table_schemas,
            finished=sorted({*manifest.content.get("finished", [])} - stamps),
        )
        side_by_side(
            self.spark,
            [partial(write_table, name, table) for name, table in report.items()],
        )
        # Reload the manifest, since other days may have been exported concurrently.
        manifest = VersionManifest(self._root)
        manifest.publish(finished=sorted({*manifest.content["finished"], *stamps}))

    def _overwrite_days(self, stamped_df: DataFrame, name: str) -> set[str]:
        """Overwrite one table's partition for each day that has rows, and return those stamps."""
        if name in ROW_ORDER:
            output_df = sort_report(stamped_df, name, "report_stamp")
        elif is_large(stamped_df):
            output_df = without_write_sort(stamped_df)
        else:
            output_df = stamped_df.hint("rebalance", "report_stamp")
        observation = Observation()
        output_df = output_df.observe(
            observation, collect_set("report_stamp").alias("stamps")
        )
        writer = csv_writer(output_df.withColumn("report_table", lit(name)))
        writer.partitionBy(*_PARTITION_SCHEMA.names).save(
            self._root.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        return set(observation.get["stamps"])
