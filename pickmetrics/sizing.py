"""Partition sizing for large inputs, to keep per-task memory bounded as tables grow."""

import math
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from pickmetrics.files import Location

# Maximum on-disk input size for a single task or a broadcast.
BYTES_PER_TASK = 10 * 2**20
ROWS_PER_TASK = 250_000

_FILE_SAMPLE_SIZE = 32
_MAX_TASKS = 4096


def estimate_input_splits(df: DataFrame) -> int:
    """Estimate the number of task-sized splits in a plan's input files, or 0 if it reads none."""
    files = sorted(df.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _FILE_SAMPLE_SIZE)]
    avg_file_size = fmean(
        Location(df.sparkSession, unquote(uri)).size() for uri in sampled_files
    )
    return math.ceil(avg_file_size * len(files) / BYTES_PER_TASK)


def is_large(df: DataFrame) -> bool:
    """Return whether a plan's estimated input size exceeds the limit for a single task."""
    return estimate_input_splits(df) > 1


def num_tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and limits the number of rows per task."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def num_tasks_for_files(df: DataFrame, copies: int = 1) -> int:
    """Return a task count based on input file size.

    Use instead of :func:`num_tasks_for_rows` when counting rows is expensive. ``copies`` is the
    number of times a task replicates each input row.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, min(estimate_input_splits(df) * copies, _MAX_TASKS))
