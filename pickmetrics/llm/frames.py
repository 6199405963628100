"""DataFrame utilities shared by several operators."""

import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    lit,
    pmod,
    row_number,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_FILTER_WORDS = 1 << 20


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid a column name collision."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add fields of a struct as columns, computing the struct only once."""
    temp_col = unique_column_name(df, "record")
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)


def record_key() -> Column:
    """Build a non-null join key from a document's id and the hash of its text."""
    return concat_ws(":", col("doc_id").cast("string"), F.hex(xxhash64("text")))


def join_sparse(docs_df: DataFrame, lookup_df: DataFrame, output_col: str) -> DataFrame:
    """Left join a materialized table on :func:`record_key`, adding its value as ``output_col``.

    Most documents have no match and get null. A Bloom filter on the keys lets them bypass the join,
    so their text is not shuffled. The filter size is capped; a saturated filter only means that
    fewer documents bypass the join.
    """
    join_key = unique_column_name(docs_df, "record")
    keyed_df = docs_df.drop(output_col).withColumn(join_key, record_key())
    values_df = lookup_df.toDF(join_key, output_col)
    num_words = min(values_df.count() // 4 + 1, _MAX_FILTER_WORDS)
    word_index = pmod(xxhash64(join_key), lit(num_words))
    mask = expr(
        f"shiftleft(1L, hash({join_key}, 1)) | shiftleft(1L, hash({join_key}, 2))"
    )

    zeros_df = docs_df.sparkSession.range(num_words).select(
        col("id").alias("place"), lit(0).alias("mask")
    )
    masks_by_word = zeros_df.union(values_df.select(word_index, mask)).groupBy("place")
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    bloom_filter = (
        masks_by_word.agg(bit_or("mask").alias("word")).agg(sorted_words).scalar()
    )

    may_match = get(bloom_filter, word_index.cast("int")).bitwiseAND(mask) == mask
    joined_df = (
        keyed_df.filter(may_match).join(values_df, join_key, "left").drop(join_key)
    )
    return joined_df.union(
        keyed_df.filter(~may_match).drop(join_key).withColumn(output_col, lit(None))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Both the JVM and Python hold several off-heap copies of each batch. The setting is not restored,
    because the plans that need it are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def hash_range_bucket(hash_col: Column, num_buckets: int) -> Column:
    """Map a signed 64-bit hash to one of ``num_buckets`` equal-width ranges, preserving order."""
    top_bits = shiftright(hash_col, 32) + (1 << 31)
    return shiftright(top_bits * num_buckets, 32)


def add_group_row_number(
    df: DataFrame,
    output_col: str,
    group_key: Column,
    slice_id: Column,
    order_by: Sequence[Column],
) -> DataFrame:
    """Add consecutive, zero-based row numbers within each group as ``output_col``.

    A single window would sort an entire group in one task. Instead, ``slice_id``, which must be
    non-decreasing along ``order_by``, splits the group into slices that are numbered independently
    and offset by the row counts of the preceding slices. Null keys form their own group, and tied
    rows get distinct numbers.
    """
    slice_key = struct(group_key.alias("group"), slice_id.alias("slice")).alias("cell")
    sort_keys = [f"order_{i}" for i in range(len(order_by))]
    sliced_df = df.select(
        struct("*").alias("row"), slice_key, *map(Column.alias, order_by, sort_keys)
    )

    group_window = Window.partitionBy("cell.group").orderBy("cell.slice")
    slice_offset = (F.sum("count").over(group_window) - col("count")).alias("before")
    offsets_df = sliced_df.groupBy("cell").count().select("cell", slice_offset)

    index_in_slice = (
        row_number().over(Window.partitionBy("cell").orderBy(*sort_keys)) - 1
    )
    numbered_df = sliced_df.withColumn("place", index_in_slice).join(offsets_df, "cell")
    row = col("row").withField(output_col, col("before") + col("place"))
    return numbered_df.select(row.alias("row")).select("row.*")


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, even if executors cannot import its class.

    Each Python worker deserializes it once and caches it across tasks.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark clean up each job's shuffle files as soon as the job finishes.

    Use for steps that write their output to shared storage, so the shuffle is never read again.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple[Any, ...]:
        return pickle.loads, (cloudpickle.dumps(self.value),)
