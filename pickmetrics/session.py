"""SparkSession setup and configuration tuning for the jobs."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pickmetrics import sizing

_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The large aggregations have high-cardinality keys, so the two-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Most jobs start with the same extract; these options let them reuse it from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 128
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    The library works with any session. Memory, shuffle partitions and ``spark.checkpoint.dir``
    depend on the cluster, so set them through ``spark-submit`` or ``options``.
    """
    builder = SparkSession.builder.appName("pickmetrics")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_OPTIONS, **(options or {})}).getOrCreate()


def without_write_sort(df: DataFrame) -> DataFrame:
    """Return ``df`` with concurrent output writers enabled, so partitioned writes skip the sort.

    Sorting makes each task buffer all its rows in memory before writing. A task that exceeds the
    open file limit still sorts its remaining rows. The option is set on a cloned session, because
    changing it on the shared session would break concurrent writes.
    """
    return _with_options(
        df, {_OPEN_FILES_SETTING: _MAX_OPEN_FILES, **df.sparkSession.conf.getAll}
    )


def with_sized_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Return ``df`` for writing, with its shuffle partition count scaled to the input file size.

    Unlike a repartition, this lets partial aggregation reduce hot keys before the shuffle. The
    options are set on a cloned session. Small inputs are returned unchanged.
    """
    if not sizing.is_large(df):
        return df
    conf = df.sparkSession.conf
    options = {
        _PARTITIONS_SETTING: max(
            int(conf.get(_PARTITIONS_SETTING)), sizing.num_tasks_for_files(df)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": sizing.BYTES_PER_TASK,
    }
    return _with_options(df, {**conf.getAll, **options})


def read_in_small_splits(
    spark: SparkSession, *paths: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table, scaling the number of input splits to the size of its files.

    A task buffers its entire split when sorting or shuffling to more than 200 partitions, and a
    default-sized split decompresses to a gigabyte. Splits are determined by the session that opens
    the files, so large inputs are opened in a cloned session. Row groups are never split.
    """
    df = spark.read.load(list(paths), "parquet", schema)
    if not sizing.is_large(df):
        return df
    read_session = _clone_session(
        spark, {_SPLITS_SETTING: sizing.num_tasks_for_files(df), **spark.conf.getAll}
    )
    return _rebind_to_session(
        read_session.read.schema(df.schema).parquet(*paths), spark
    )


def _with_options(df: DataFrame, options: Mapping[str, str | int]) -> DataFrame:
    return _rebind_to_session(df, _clone_session(df.sparkSession, options))


def _clone_session(
    spark: SparkSession, options: Mapping[str, str | int]
) -> SparkSession:
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in options.items():
        is_session_scoped = not key.startswith(
            "spark."
        ) or new_session.conf.isModifiable(key)
        if is_session_scoped and inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def _rebind_to_session(df: DataFrame, target_session: SparkSession) -> DataFrame:
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
