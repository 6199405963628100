"""Test weighted rendezvous hashing properties and slot numbering."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from pickmetrics.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)


def test_distribution_matches_weights_and_resharding_moves_minimal_keys(spark):
    weight_configs = [[1, 2, 0, 5], [1, 2, 0, 5, 2], [1, 0, 0, 5]]
    rows = (
        spark.range(20_000)
        .select(*(shard_for_key(col("id"), config) for config in weight_configs))
        .collect()
    )
    for weights, shards in zip(weight_configs, zip(*rows)):
        shares = [shards.count(shard) / len(rows) for shard in range(len(weights))]
        assert shares == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.012
        )
    assert all(
        after_add in (before, 4) and (before == 1 or after_remove == before)
        for before, after_add, after_remove in rows
    )


def test_slots_are_contiguous_regardless_of_keys_and_partitioning(spark, configure):
    ids = [*range(300), *[7] * 150, None, None]
    docs = with_colliding_columns(
        make_documents(spark, (EDGE_CASE_TEXTS[:7] * 70)[: len(ids)], ids),
        "shard",
        "slot",
    )
    rows = assign_shards(docs, [1] * 5).collect()

    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert_colliding_columns_preserved(rows)

    configure({"spark.sql.shuffle.partitions": "11"})
    repartitioned_rows = (
        assign_shards(docs.repartition(2), [1] * 5)
        .select("doc_id", "shard", "slot")
        .collect()
    )
    assert set(map(tuple, repartitioned_rows)) == {
        (row.doc_id, row.shard, row.slot) for row in rows
    }
    assert assign_shards(docs.limit(0), [1]).collect() == []


def test_written_shards_are_in_slot_order(spark, many_partitions, tmp_path):
    write_shards(
        assign_shards(make_documents(spark, ["text"] * 500), [1, 3]),
        str(tmp_path / "shards"),
    )
    sizes = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        sizes.append(len(slots))
    assert (len(sizes), sum(sizes)) == (2, 500)


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(lit(1), weights)
