"""Shard assignment by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Resch, 2015).

Each key is assigned to the shard with the highest score, which depends only on the key, the shard
index and the shard weight. Adding a shard therefore only moves records into that shard, and
lowering a shard's weight, even to zero, only moves records out of it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from pickmetrics.llm.frames import (
    hash_range_bucket,
    add_group_row_number,
    get_shuffle_partitions,
)


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for a key. Shard ``i`` receives keys in proportion to ``weights[i]``.

    Keys are hashed as strings, so changing the column type does not reassign them. Null is treated
    as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be above zero"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        key_hash = xxhash64(key.cast("string"), shard)
        uniform = (shiftrightunsigned(key_hash, 12) + 0.5) / 2.0**52
        return struct((-weight / log(uniform)).alias("bid"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based row number within the shard.

    Records with the same key, including null, go to the same shard. Slots are ordered by a hash of
    ``doc_id``, which gives a pseudorandom order with duplicate ids in adjacent slots. This avoids
    sending a whole shard or a hot key through a single task.
    """
    sharded_df = df.withColumn("shard", shard_for_key(col(key), weights))
    id_hash = xxhash64(col("doc_id").cast("string"))
    bucket = hash_range_bucket(id_hash, get_shuffle_partitions(df.sparkSession))
    return add_group_row_number(
        sharded_df, "slot", col("shard"), bucket, [id_hash, col("doc_id")]
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as a new Parquet table partitioned by shard.

    Reading a partition's files in filename order yields its records in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
