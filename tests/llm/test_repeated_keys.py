"""Test direct and relayed key exchange against in-memory key counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from pickmetrics.llm.repeated_keys import (
    MESSAGE_SCHEMA,
    KeyExchange,
    decode_metadata,
    decode_repeats,
)

NUM_BLOCKS = 100
MEMO_SCHEMA = pa.schema({"block": pa.int64()})


@pytest.fixture(scope="module")
def keys_of():
    """Return keys by block ID, including one empty block.

    A single hot key makes up a third of each non-empty block; the other keys rarely repeat.
    """
    rng = np.random.default_rng(0)
    pool = rng.integers(0, 2**64, 20_000, np.uint64)
    blocks = [(i // 10 << 32) + i % 10 for i in range(1, NUM_BLOCKS)]
    keys_by_block = {
        block: np.append(rng.choice(pool, 200), pool[[0] * 100]) for block in blocks
    }
    return {0: pool[:0], **keys_by_block}


def collect_sent_batches(exchange, keys_by_block):
    batches = []
    for block, keys in keys_by_block.items():
        metadata = pa.record_batch([[block]], schema=MEMO_SCHEMA)
        batches += exchange.parcels_of(block, metadata, np.arange(len(keys)), [keys])
    return pa.Table.from_batches(batches).combine_chunks()


@pytest.mark.parametrize("max_fan_out", [NUM_BLOCKS, 10])
def test_assigns_unique_ids_only_to_repeated_keys(spark, keys_of, max_fan_out):
    exchange = KeyExchange(NUM_BLOCKS, max_fan_out)
    responses = exchange.answers_to(
        spark.createDataFrame(collect_sent_batches(exchange, keys_of), MESSAGE_SCHEMA)
    ).toArrow()

    key_counts = Counter(np.concatenate(list(keys_of.values())).tolist())
    key_id_pairs = set()
    for block, keys in keys_of.items():
        block_responses = responses.filter(pc.equal(responses["block"], block))
        positions, key_ids = decode_repeats(block_responses)
        assert positions.tolist() == [
            i for i, key in enumerate(keys.tolist()) if key_counts[key] > 1
        ]
        assert decode_metadata(block_responses, MEMO_SCHEMA).to_pylist() == [
            {"block": block}
        ]
        key_id_pairs.update(zip(keys[positions].tolist(), key_ids.tolist()))
    assert (
        len(key_id_pairs)
        == len({key for key, _ in key_id_pairs})
        == len({key_id for _, key_id in key_id_pairs})
    )


def test_relays_limit_fan_out_and_distribute_hot_key(keys_of):
    def max_message_count(exchange, group_column):
        messages = collect_sent_batches(exchange, keys_of)
        return max(
            Counter(
                messages.filter(pc.field("receiver") >= 0)[group_column].to_pylist()
            ).values()
        )

    direct = KeyExchange(NUM_BLOCKS)
    relayed = KeyExchange(NUM_BLOCKS, max_fan_out=10)
    assert max_message_count(direct, "receiver") == NUM_BLOCKS - 1
    assert max_message_count(relayed, "receiver") <= 25
    assert max_message_count(relayed, "block") == 10
