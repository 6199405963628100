"""Bin-pack document pieces into as few training sequences as possible without splitting them.

Only a histogram of piece lengths is collected to the driver, which plans how many sequences to
fill with each configuration. Pieces then get a row number within their length, which maps each one
to a slot in the plan.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from pickmetrics.llm.arrays import sizes_to_offsets
from pickmetrics.llm.cutting_stock import Configuration, plan_sequences
from pickmetrics.llm.frames import (
    hash_range_bucket,
    add_group_row_number,
    broadcast_object,
    get_shuffle_partitions,
    unique_column_name,
    with_struct_fields,
)
from pickmetrics.llm.tokens import SEQUENCE_TOKENS
from pickmetrics.workspace import materialize


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``, as returned by
    :func:`~.tokens.tokenize_into_pieces`, and is materialized to shared storage once. Duplicate
    rows get separate slots. Raises ``ValueError`` if a length is null, below 1 or above
    ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces, "pieces")
    clamped_length = least(greatest("length", lit(0)), lit(capacity + 1))
    histogram = dict(pieces.groupBy(clamped_length).count().collect())
    broadcast_slots = broadcast_object(
        spark, _Places.of(plan_sequences(histogram, capacity))
    )

    def assign_slots(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        slots = broadcast_slots.value.find(lengths.to_numpy(), row_numbers.to_numpy())
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    row_number_col = unique_column_name(pieces, "number")
    piece_hash = xxhash64("doc_id", "piece")
    sort_keys = [piece_hash, col("doc_id"), col("piece")]
    bucket = hash_range_bucket(piece_hash, get_shuffle_partitions(spark))
    numbered = add_group_row_number(
        pieces, row_number_col, col("length"), bucket, sort_keys
    )
    slot = arrow_udf(assign_slots, "sequence_id long, offset long")(
        "length", row_number_col
    )
    return with_struct_fields(numbered, slot, ["sequence_id", "offset"]).drop(
        row_number_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and, for attention masks, ``pieces``."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    pieces = transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select("sequence_id", ids.alias("ids"), pieces.alias("pieces"))


@dataclass(frozen=True)
class _Places:
    """Lookup table of planned slots, with one run per length and configuration, in length order."""

    lengths: np.ndarray
    first_sequences: np.ndarray
    first_offsets: np.ndarray
    per_sequence: np.ndarray
    run_offsets: np.ndarray

    @classmethod
    def of(cls, plan: Counter[Configuration]) -> "_Places":
        runs, sequence_id = [], 0
        for configuration, num_sequences in sorted(plan.items()):
            offset = 0
            for length, per_sequence in Counter(configuration).items():
                runs.append(
                    (
                        length,
                        sequence_id,
                        offset,
                        per_sequence,
                        per_sequence * num_sequences,
                    )
                )
                offset += length * per_sequence
            sequence_id += num_sequences
        *columns, sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T.copy()
        return cls(*columns, sizes_to_offsets(sizes))

    def find(self, lengths: np.ndarray, row_numbers: np.ndarray) -> list[np.ndarray]:
        """Look up each piece's sequence ID and offset from its row number within its length."""
        slot = self.run_offsets[np.searchsorted(self.lengths, lengths)] + row_numbers
        run = np.searchsorted(self.run_offsets, slot, side="right") - 1
        sequence_index, piece_index = np.divmod(
            slot - self.run_offsets[run], self.per_sequence[run]
        )
        return [
            self.first_sequences[run] + sequence_index,
            self.first_offsets[run] + piece_index * lengths,
        ]
