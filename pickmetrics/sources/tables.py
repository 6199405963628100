"""File-based table I/O and job inputs, validated against their declared schemas."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from pickmetrics import schemas
from pickmetrics.errors import UnexpectedContentError
from pickmetrics.files import Location, detect_format, path_exists
from pickmetrics.operators.enrich import enrich_positions
from pickmetrics.operators.extract import extract_positions, filter_picks_by_date
from pickmetrics.operators.history import current_history
from pickmetrics.operators.tours import prepare_lookup
from pickmetrics.session import read_in_small_splits
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.sources.delimited import csv_reader

log = logging.getLogger(__name__)

TABLE_FORMATS = ("parquet", "csv")
# Name prefixes of the entries that Spark creates in an output directory.
_OUTPUT_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary")
# German headers that a manually maintained lookup sheet may use instead of the English ones.
_GERMAN_LOOKUP_HEADERS = {
    "Laufmeter_in_Regalen": "shelf_meters",
    "Tour_Kategorie": "tour_category",
}


def read_untyped(
    spark: SparkSession, path: str, one_row_per_line: bool = False
) -> DataFrame:
    """Read a file or directory without enforcing a schema, detecting the format from its suffix.

    CSV types are never inferred, so a key such as '01' keeps its leading zero. Setting
    ``one_row_per_line`` makes CSV files splittable, so even large files are read in parallel.
    """
    if detect_format(path, TABLE_FORMATS) == "parquet":
        return read_in_small_splits(spark, path)
    return csv_reader(spark, one_row_per_line=one_row_per_line).load(path)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read a table and conform it to ``schema``, failing if a required column is missing."""
    return schemas.conform(read_untyped(spark, path), schema, path, optional_columns)


def save_in_place(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Overwrite the table at ``path``, refusing if it contains anything but Spark output."""
    entries = Location(spark, path).names()
    if unexpected := [
        name for name in entries if not name.startswith(_OUTPUT_FILE_PREFIXES)
    ]:
        raise UnexpectedContentError(
            f"{path} is not an earlier save: it holds {unexpected[0]}"
        )
    writer.mode("overwrite").save(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return schemas.conform(
        spark.range(1).limit(0), schema, "empty table", optional=schema.names
    )


def read_picks(
    spark: SparkSession, path: str, one_row_per_line: bool = False
) -> DataFrame:
    """Read raw picks. ``booked_at`` is null if the source has no booking times."""
    return schemas.conform_picks(read_untyped(spark, path, one_row_per_line), path)


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """Read the article master."""
    return read_table(spark, path, schemas.ARTICLES)


def read_lookup(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the tour lookup, or return ``None`` if the path is empty or missing.

    The ``tour_category`` column is optional.
    """
    if not path_exists(spark, path):
        log.warning(
            "There is no tour lookup at %r, so the tour columns will be null", path
        )
        return None
    raw_df = read_untyped(spark, path).withColumnsRenamed(_GERMAN_LOOKUP_HEADERS)
    return schemas.conform(
        raw_df, schemas.TOUR_LOOKUP, path, optional=["tour_category"]
    )


def read_history_log(spark: SparkSession, path: str | None) -> DataFrame:
    """Read all history rows from previous runs. An empty or missing path yields no rows."""
    if not path_exists(spark, path):
        return empty_table(spark, schemas.HISTORY_LOG)
    return read_table(spark, path, schemas.HISTORY_LOG)


@dataclass(frozen=True)
class Sources:
    """The three inputs of the detail table, independent of where they are stored."""

    picks: DataFrame
    articles: DataFrame
    lookup: DataFrame | None = None

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        picks_path: str,
        articles_path: str,
        lookup_path: str | None = None,
        one_row_per_line: bool = False,
    ) -> "Sources":
        """Read the inputs from Parquet or CSV. ``one_row_per_line`` applies only to the picks."""
        master_data = read_articles(spark, articles_path), read_lookup(
            spark, lookup_path
        )
        return cls(read_picks(spark, picks_path, one_row_per_line), *master_data)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the inputs belong to."""
        return self.picks.sparkSession

    def checked(self) -> "Sources":
        """Return a copy with the lookup validated once up front, logging any rejected keys."""
        return replace(self, lookup=prepare_lookup(self.lookup))

    def between(self, start_date: date | None, end_date: date | None) -> "Sources":
        """Return a copy with the picks filtered to a date range."""
        return replace(
            self, picks=filter_picks_by_date(self.picks, start_date, end_date)
        )

    def detail(self, settings: Settings = DEFAULTS) -> DataFrame:
        """Build the detail table of enriched positions."""
        positions = extract_positions(self.picks, self.articles, settings)
        return enrich_positions(positions, self.lookup, settings)


class DataFolder:
    """A directory that stores each input table as ``<name>.parquet``. Tables are loaded lazily."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def path_of(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{table_name}.parquet"

    @cached_property
    def picks(self) -> DataFrame:
        """Raw picks."""
        return read_picks(self.spark, self.path_of("pick_history"))

    @cached_property
    def articles(self) -> DataFrame:
        """The article master."""
        return read_articles(self.spark, self.path_of("article_master"))

    @cached_property
    def lookup(self) -> DataFrame:
        """The tour lookup; empty if the table is missing."""
        lookup_df = read_lookup(self.spark, self.path_of("tour_lookup"))
        return (
            empty_table(self.spark, schemas.TOUR_LOOKUP)
            if lookup_df is None
            else lookup_df
        )

    @cached_property
    def history_log(self) -> DataFrame:
        """All history rows from previous runs; empty if the table is missing."""
        return read_history_log(self.spark, self.path_of("kpi_history"))

    @cached_property
    def history_updates(self) -> DataFrame:
        """Pending batches of hourly rows to merge into the history."""
        return self._read("history_updates", schemas.HISTORY_UPDATES)

    @cached_property
    def position_sheets(self) -> DataFrame:
        """Archived positions, read as stored without schema enforcement."""
        return read_untyped(self.spark, self.path_of("position_sheets"))

    @cached_property
    def report_runs(self) -> DataFrame:
        """The scheduler's log of job starts."""
        return self._read("report_runs", schemas.REPORT_RUNS)

    @cached_property
    def storage_bins(self) -> DataFrame:
        """The storage bins of the main site and their sizes."""
        return self._read("storage_bins", schemas.STORAGE_BINS)

    @cached_property
    def rack_distances(self) -> DataFrame:
        """The walking distances within each area of the main site."""
        return self._read("rack_distances", schemas.RACK_DISTANCES)

    def sources(self, with_tours: bool = True) -> Sources:
        """Return the inputs of the detail table."""
        return Sources(self.picks, self.articles, self.lookup if with_tours else None)

    def positions(self) -> DataFrame:
        """Extract the positions for all days."""
        return extract_positions(self.picks, self.articles)

    def detail(self, with_tours: bool = False) -> DataFrame:
        """Build the detail table for all days, joining the lookup only if ``with_tours`` is set."""
        return self.sources(with_tours).detail()

    def history(self) -> DataFrame:
        """Return the current row for each history ID."""
        return current_history(self.history_log)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path_of(table_name), schema)
