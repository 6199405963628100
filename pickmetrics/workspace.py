"""Materialize intermediate tables on shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from pickmetrics.errors import NoSharedFolderError
from pickmetrics.files import Location
from pickmetrics.session import with_sized_shuffle_partitions

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    A checkpoint directory is required except in local mode, which falls back to the system
    temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master == "local" or context.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise NoSharedFolderError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path ending in ``name`` whose contents are kept until application exit."""
    return f"{_application_folder(spark, get_shared_folder(spark))}/{uuid.uuid4().hex[:12]}-{name}"


def temporary_folder(spark: SparkSession, name: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory scoped to the ``with`` block."""
    return Location(
        spark, _application_folder(spark, get_shared_folder(spark))
    ).temporary_folder(name)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Compute ``rows`` once, write the result to shared storage and read it back.

    This truncates the lineage: downstream steps see the same rows across repeated reads and
    executor failures, and the planner gets accurate size statistics.
    """
    return _write_and_reload(
        rows, scratch_path(rows.sparkSession, name), rows.sparkSession
    )


def materialize_in_small_tasks(rows: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, but scale the shuffle partition count to the input files."""
    spark = rows.sparkSession
    return _write_and_reload(
        with_sized_shuffle_partitions(rows), scratch_path(spark, name), spark
    )


@contextmanager
def temporary_table(
    rows: DataFrame,
    name: str,
    reader: SparkSession | None = None,
    compression: str | None = None,
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up the table's files when the ``with`` block exits.

    ``reader`` is the session used to read the table back and defaults to the one that computes it.
    ``compression`` overrides the session's Parquet codec.
    """
    spark = reader or rows.sparkSession
    with temporary_folder(spark, name) as folder:
        yield _write_and_reload(rows, f"{folder}/rows", spark, compression)


@contextmanager
def rolling_table(name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialize` for loops that retains only the latest table.

    Each table may depend on the previous one, which is cleaned up only after the write completes.
    """
    with ExitStack() as stack:

        def checkpoint(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(temporary_table(rows, name))

        yield checkpoint


def _write_and_reload(
    rows: DataFrame, path: str, reader: SparkSession, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return reader.read.schema(rows.schema).parquet(path)


@functools.cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    return Location(spark, parent).folder_until_exit("pickmetrics")
