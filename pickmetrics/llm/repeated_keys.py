"""Find duplicate keys across all blocks of a corpus without shuffling one row per key.

A *block* holds keys at numbered positions. It deduplicates them locally and sends each to its hash
*bucket*, packing all keys for one bucket into a single binary *message*. The bucket responds with
a globally unique *ID* for each repeated key.

There are about as many buckets as blocks. At very large scale, each message would hold a single
key, and a hot key present in every block would overload its bucket. Messages are then routed
through *relays*, each of which serves one group of blocks and one range of buckets and deduplicates
their keys before forwarding them. With ``n`` blocks, this reduces fan-in and fan-out to about
``sqrt(n)``: 5,000 for 100 TB of text.

A sender's output depends only on its input data, not on arrival order, so messages from a retried
task are consistent with those delivered before its executor was lost.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pickmetrics.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    run_offsets,
)
from pickmetrics.llm.text import window_hashes

MESSAGE_SCHEMA = "receiver long, block long, kind byte, content binary"
MAX_FAN_OUT = 1 << 15

# One or two uint64 columns. A single-column key must already be a hash.
Keys = list[np.ndarray]

# Message types. _KEYS requests get _NAMES responses (IDs of repeated keys). _ECHOES (local
# duplicates) and _MEMO (metadata) are passed back to the sender unchanged.
_KEYS, _NAMES, _ECHOES, _MEMO = range(4)
_KEY_ID_DTYPE = np.dtype([("position", "<u4"), ("name", "<u8")])
_LOCAL_DUPLICATE_DTYPE = np.dtype([("position", "<u4"), ("original", "<u4")])
# Bit set in a key's position when the sender already knows the key is a duplicate.
_DUPLICATE_FLAG = np.uint32(1 << 31)
# Relays appear to buckets as blocks with IDs starting at this value.
_FIRST_RELAY_ID = 1 << 62
_ORIGINS_SCHEMA = pa.schema({"block": pa.int64(), "positions": pa.list_(pa.uint32())})


@dataclass(frozen=True)
class KeyExchange:
    """Routes messages between blocks and buckets, via relays if ``buckets > max_fan_out``."""

    buckets: int
    max_fan_out: int = MAX_FAN_OUT

    def parcels_of(
        self, block_id: int, metadata: pa.RecordBatch, positions: np.ndarray, keys: Keys
    ) -> list[pa.RecordBatch]:
        """Build the request messages for a block. ``metadata`` is returned with the responses."""
        if relays_per_group := self._relays_per_team():
            block_group = _assign_buckets(
                [window_hashes(np.array([block_id], np.uint64), 1)], relays_per_group
            )
            receivers = block_group * relays_per_group + _assign_buckets(
                keys, relays_per_group
            )
        else:
            receivers = _assign_buckets(keys, self.buckets)
        return _build_key_messages(
            block_id,
            metadata,
            positions,
            keys,
            receivers,
            np.zeros(len(positions), bool),
        )

    def answers_to(self, parcels: DataFrame) -> DataFrame:
        """Compute responses to the request messages in ``parcels``.

        Group the result by ``block`` for :func:`decode_repeats` and :func:`decode_metadata`.
        """
        relays_per_group = self._relays_per_team()
        if not relays_per_group:
            return parcels.groupBy("receiver").applyInArrow(
                _assign_repeat_ids, MESSAGE_SCHEMA
            )

        def forward_requests(messages: pa.Table) -> pa.Table:
            return _relay_requests(messages, relays_per_group * relays_per_group)

        relayed = parcels.groupBy("receiver").applyInArrow(
            forward_requests, MESSAGE_SCHEMA
        )
        responses = relayed.groupBy("receiver").applyInArrow(
            _assign_repeat_ids, MESSAGE_SCHEMA
        )
        return responses.groupBy("block").applyInArrow(_relay_responses, MESSAGE_SCHEMA)

    def _relays_per_team(self) -> int:
        return (
            math.ceil(math.sqrt(self.buckets)) if self.buckets > self.max_fan_out else 0
        )


def has_repeats(answers: DataFrame) -> bool:
    """Return whether the responses report any repeated key."""
    return not answers.filter(col("kind") == _NAMES).isEmpty()


def decode_repeats(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and IDs of a block's repeated keys, in ascending position order."""
    id_entries = _extract_payload(answers, _NAMES).view(_KEY_ID_DTYPE)
    local_duplicates = _extract_payload(answers, _ECHOES).view(_LOCAL_DUPLICATE_DTYPE)
    id_entries = id_entries[np.argsort(id_entries["position"])]
    original_indices = np.searchsorted(
        id_entries["position"], local_duplicates["original"]
    )
    positions = np.concatenate(
        [id_entries["position"], local_duplicates["position"]]
    ).astype(np.int64)
    order = np.argsort(positions)
    return (
        positions[order],
        np.concatenate([id_entries["name"], id_entries["name"][original_indices]])[
            order
        ],
    )


def decode_metadata(answers: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    """Deserialize the metadata that a block sent with its keys."""
    return pa.ipc.read_record_batch(_extract_payload(answers, _MEMO).tobytes(), schema)


def _build_key_messages(
    sender: int,
    metadata: pa.RecordBatch,
    positions: np.ndarray,
    keys: Keys,
    receivers: np.ndarray,
    is_known_duplicate: np.ndarray,
) -> list[pa.RecordBatch]:
    """Build messages for distinct keys (with first positions), local duplicates and metadata."""
    order, offsets = _sort_and_group_keys(keys)
    positions = positions[order]
    counts = np.diff(offsets)
    distinct_indices = order[offsets[:-1]]
    first_positions = np.minimum.reduceat(positions, offsets[:-1])
    original_positions = np.repeat(first_positions, counts)
    is_duplicate = positions != original_positions
    local_duplicates = _to_structured_array(
        _LOCAL_DUPLICATE_DTYPE,
        positions[is_duplicate],
        original_positions[is_duplicate],
    )

    flagged_positions = (
        first_positions
        | ((counts > 1) | is_known_duplicate[distinct_indices]) * _DUPLICATE_FLAG
    )
    receiver_order = np.argsort(receivers[distinct_indices], kind="stable")
    send_indices = distinct_indices[receiver_order]
    entries = _to_structured_array(
        _entry_dtype(len(keys)),
        flagged_positions[receiver_order],
        *(part[send_indices] for part in keys),
    )
    offsets = run_offsets(receivers[send_indices])

    # Pass-through messages use negative addresses. Other addresses encode the number of key
    # columns in their lowest bit.
    addresses = receivers[send_indices[offsets[:-1]]] * 2 + len(keys) - 1
    passthrough = pa.array(
        [local_duplicates.tobytes(), metadata.serialize().to_pybytes()], pa.binary()
    )
    return [
        _build_message_batch(
            addresses, sender, _KEYS, to_binary_array(entries, offsets)
        ),
        _build_message_batch(-1 - sender, sender, [_ECHOES, _MEMO], passthrough),
    ]


def _assign_repeat_ids(parcels: pa.Table) -> pa.Table:
    """Assign an ID to each repeated key in this bucket and build responses for its senders."""
    address = parcels["receiver"][0].as_py()
    if address < 0:
        return parcels
    keys, is_known_duplicate, origins = _unpack_keys(parcels, address)
    order, offsets = _sort_and_group_keys(keys)
    counts = np.diff(offsets)
    is_repeated = (counts > 1) | is_known_duplicate[order[offsets[:-1]]]

    repeat_ids = np.repeat(
        (address << 32) + np.arange(is_repeated.sum()), counts[is_repeated]
    )
    repeat_indices = order[np.repeat(is_repeated, counts)]
    sender_order = np.argsort(repeat_indices)
    return _build_responses(
        origins, repeat_indices[sender_order], repeat_ids[sender_order]
    )


def _relay_requests(parcels: pa.Table, num_buckets: int) -> pa.Table:
    """Deduplicate and forward a relay's keys to buckets, recording their origins as metadata."""
    address = parcels["receiver"][0].as_py()
    if address < 0:
        return parcels
    keys, is_known_duplicate, origins = _unpack_keys(parcels.sort_by("block"), address)
    positions = np.arange(len(is_known_duplicate))
    receivers = _assign_buckets(keys, num_buckets)
    messages = _build_key_messages(
        _FIRST_RELAY_ID + address,
        origins,
        positions,
        keys,
        receivers,
        is_known_duplicate,
    )
    return pa.Table.from_batches(messages)


def _relay_responses(answers: pa.Table) -> pa.Table:
    """Route a relay's responses back to the originating blocks."""
    if answers["block"][0].as_py() < _FIRST_RELAY_ID:
        return answers
    return _build_responses(
        decode_metadata(answers, _ORIGINS_SCHEMA), *decode_repeats(answers)
    )


def _unpack_keys(
    parcels: pa.Table, address: int
) -> tuple[Keys, np.ndarray, pa.RecordBatch]:
    """Decode messages into concatenated keys, their known-duplicate flags and their origins."""
    dtype = _entry_dtype(address % 2 + 1)
    data, offsets = flatten_bytes(parcels["content"].combine_chunks())
    entries = data.view(dtype)
    keys = [np.ascontiguousarray(entries[field]) for field in dtype.names[1:]]
    positions = to_list_array(
        entries["position"] & ~_DUPLICATE_FLAG, offsets // dtype.itemsize
    )
    origins = pa.record_batch(
        [parcels["block"].combine_chunks(), positions], schema=_ORIGINS_SCHEMA
    )
    return keys, entries["position"] >= _DUPLICATE_FLAG, origins


def _build_responses(
    origins: pa.RecordBatch, repeat_indices: np.ndarray, repeat_ids: np.ndarray
) -> pa.Table:
    """Build one message of repeated key IDs per sender. ``repeat_indices`` must be ascending."""
    positions = origins["positions"]
    senders = (
        np.searchsorted(positions.offsets.to_numpy(), repeat_indices, side="right") - 1
    )
    offsets = run_offsets(senders)
    payloads = to_binary_array(
        _to_structured_array(
            _KEY_ID_DTYPE, positions.values.to_numpy()[repeat_indices], repeat_ids
        ),
        offsets,
    )
    block_ids = origins["block"].to_numpy()[senders[offsets[:-1]]]
    return pa.table(_build_message_batch(-1 - block_ids, block_ids, _NAMES, payloads))


def _sort_and_group_keys(keys: Keys) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and the offsets of each run of equal keys."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys)
    return order, run_offsets(*(part[order] for part in keys))


def _assign_buckets(keys: Keys, num_buckets: int) -> np.ndarray:
    """Bucket keys by hash range, so that ``n * n`` buckets subdivide ``n`` buckets."""
    hashes = (
        keys[0]
        if len(keys) == 1
        else window_hashes(np.column_stack(keys).ravel(), 2)[::2]
    )
    return ((hashes >> 32) * num_buckets >> 32).astype(np.int64)


def _entry_dtype(num_key_columns: int) -> np.dtype:
    return np.dtype(
        [("position", "<u4"), *((f"key_{i}", "<u8") for i in range(num_key_columns))]
    )


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, dtype=dtype))


def _extract_payload(parcels: pa.Table, kind: int) -> np.ndarray:
    return flatten_bytes(
        parcels["content"].filter(pc.equal(parcels["kind"], kind)).combine_chunks()
    )[0]


def _build_message_batch(
    receiver: ArrayLike, block_id: ArrayLike, kind: ArrayLike, content: pa.Array
) -> pa.RecordBatch:
    header = {
        "receiver": np.int64(receiver),
        "block": np.int64(block_id),
        "kind": np.int8(kind),
    }
    columns = {name: np.full(len(content), value) for name, value in header.items()}
    return pa.record_batch({**columns, "content": content})
