"""Joins and running totals that preserve parallelism under data skew."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pickmetrics import sizing
from pickmetrics.workspace import materialize

SLICE_COLUMN = "slice_no"

# Single-slice keys are hash-partitioned and may collide, so keep slices well below the task size.
_SLICES_PER_TASK = 16


def skew_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` (one row per key) to ``df`` so that Spark can split hot keys.

    Adaptive query execution splits a skewed partition only if both inputs come directly from a
    shuffle and no downstream step relies on the join's partitioning. A plain join to an aggregate
    on the same keys meets neither condition. A null-safe join meets both, because it shuffles on
    derived keys.
    """
    key_aliases = {key: f"{key}_of_group" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salt_join_inputs(
    df: DataFrame, lookup: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Salt both join inputs and repartition them into small, balanced partitions.

    Join the results on ``join_key``, a string column, and the salt column ``slice_no``.

    Keys are counted eagerly on both sides. A hot key's rows are split into slices that are assigned
    to partitions round-robin, and its ``lookup`` rows are replicated for each slice. Only the hot
    keys, a few per task, are collected to the driver. Identical rows get the same salt, so
    deduplicating them needs no further shuffle.

    A shuffle hash join is hinted, with ``lookup`` as the build side, to avoid sorting ``df``. The
    hint is omitted if any key in ``lookup`` has more than ``sizing.ROWS_PER_TASK`` rows.
    """
    spark = df.sparkSession
    num_slices = ceil(col("count") * _SLICES_PER_TASK / sizing.ROWS_PER_TASK).alias(
        "slices"
    )
    hot_keys_expr = sort_array(
        collect_list(when(num_slices > 1, struct(num_slices, join_key)))
    )
    row_count, hot_keys = (
        df.groupBy(join_key).count().agg(F.sum("count"), hot_keys_expr).first()
    )
    lookup = lookup.dropna(subset=join_key)
    lookup_count, max_rows_per_key = (
        lookup.groupBy(join_key).count().agg(F.sum("count"), F.max("count")).first()
    )
    num_tasks = sizing.num_tasks_for_rows(spark, (row_count or 0) + (lookup_count or 0))

    slice_counts = [min(row.slices, num_tasks) for row in hot_keys]
    columns = [
        [row[join_key] for row in hot_keys],
        slice_counts,
        list(accumulate(slice_counts)),
    ]
    schema = pa.schema(
        {join_key: pa.string(), "slices": pa.int64(), "last_turn": pa.int64()}
    )
    hot_keys_df = spark.createDataFrame(pa.table(columns, schema=schema))

    def salt_and_repartition(input_df: DataFrame, salt: Column) -> DataFrame:
        partition_offset = coalesce("last_turn", F.hash(join_key)) - col(SLICE_COLUMN)
        return (
            skew_join(input_df, broadcast(hot_keys_df), [join_key], "left")
            .withColumn(SLICE_COLUMN, salt)
            .select(
                *input_df.columns,
                pmod(partition_offset, lit(num_tasks)).cast("int").alias(SLICE_COLUMN),
            )
            .repartitionById(num_tasks, SLICE_COLUMN)
        )

    num_salts = coalesce("slices", lit(1))
    salted_lookup = salt_and_repartition(
        lookup, explode(sequence(lit(0), num_salts - 1))
    )
    if (max_rows_per_key or 0) <= sizing.ROWS_PER_TASK:
        salted_lookup = salted_lookup.hint("shuffle_hash")
    return (
        salt_and_repartition(df, pmod(xxhash64(*df.columns), num_salts)),
        salted_lookup,
    )


def assign_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by ``order`` into roughly equal slices, numbered in ``slice_no``.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*order)
    return materialize(
        partitioned.withColumn(SLICE_COLUMN, spark_partition_id()), "slices"
    )


def add_running_sums(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    slice_of: Column | None = None,
) -> DataFrame:
    """Add each amount's running sum within its group, and the group total as ``<name>_total``.

    A plain window would sort each group in a single task. Instead, each slice of a group is summed
    independently and offset by the total of the preceding slices, which takes only one row per
    slice to compute. Rows that tie in ``order`` get the same running sum.

    ``slice_of`` is an optional slice expression. It must be non-decreasing along ``order``, and
    each of its values should cover few rows per group. Passing it avoids sampling and
    materializing the input.
    """
    if slice_of is None:
        sliced = assign_range_slices(df, [*group, *order])
    else:
        sliced = df.withColumn(SLICE_COLUMN, slice_of)

    slice_sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_sums = [
        F.sum(name).over(preceding_window).alias(name) for name in amounts
    ]
    group_totals = [
        F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts
    ]
    offsets = (
        sliced.groupBy(*group, SLICE_COLUMN)
        .agg(*slice_sums)
        .select(
            *group, SLICE_COLUMN, struct(*preceding_sums).alias("before"), *group_totals
        )
    )

    slice_window = Window.partitionBy(*group, SLICE_COLUMN).orderBy(*order)
    running_sums = {
        name: coalesce(col("before")[name], lit(0))
        + coalesce(F.sum(amount).over(slice_window), lit(0))
        for name, amount in amounts.items()
    }
    return (
        skew_join(sliced, offsets, [*group, SLICE_COLUMN])
        .withColumns(running_sums)
        .drop("before", SLICE_COLUMN)
    )
