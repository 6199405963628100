"""Repeated substring detection by prefix doubling (Karp, Miller and Rosenberg, 1972).

A *window* is a sequence of consecutive words in one document. The first level hashes every short
window and assigns a shared *label* to duplicates. A window of twice the length can repeat only if
both halves do, and two such windows are equal exactly when the labels of their halves match. Each
later level therefore extends only the previous level's repeated windows and compares label pairs
without reading the text. Iteration stops when no window repeats or the target length is reached.

Documents are processed in *blocks* of a few megabytes, whose window labels are resolved through
:mod:`.repeated_keys`. Storing one row per window would take several times the space of the text.
"""

import math
from collections.abc import Iterator
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, octet_length

from pickmetrics.llm.arrays import (
    to_list_array,
    find,
    offsets_to_parent_indices,
    run_offsets,
)
from pickmetrics.llm.frames import (
    join_sparse,
    limit_arrow_batches,
    record_key,
    shuffles_released,
    with_struct_fields,
)
from pickmetrics.llm.repeated_keys import (
    MAX_FAN_OUT,
    MESSAGE_SCHEMA,
    KeyExchange,
    has_repeats,
    decode_metadata,
    decode_repeats,
)
from pickmetrics.llm.text import iter_text_blocks, split_words, window_hashes
from pickmetrics.workspace import materialize, rolling_table

WINDOW = 35
INITIAL_WINDOW = 9
BLOCK_BYTES = 4 << 20

_TEXT_INDEX_SCHEMA = pa.schema({"record": pa.string(), "first_word": pa.int64()})
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    first_length: int = INITIAL_WINDOW,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Repeats within a document or across duplicate rows also count. Repeats are detected on the
    original input, and all occurrences are removed. Adds ``n_words``, ``n_removed``,
    ``removed_spans`` (half-open ranges of word indices) and ``kept_text``, where the remaining
    words keep the whitespace that followed them. A text with no removals is unchanged, even if
    null; a text with all words removed becomes empty.

    Only windows of ``first_length`` words are compared by 64-bit hash. A longer window is a false
    positive only if such a subwindow collides with the corresponding part of an otherwise identical
    window. ``block_bytes`` and ``max_fan_out`` tune the shuffles and never affect the result.
    """
    spans_df = docs.sparkSession.createDataFrame(
        [], f"record string, spans {_SPANS_SCHEMA}"
    )
    levels = _iter_repeat_levels(
        docs, min(first_length, window), window, block_bytes, max_fan_out
    )
    with closing(levels):
        for length, level_df in levels:
            if length == window:
                spans_df = _compute_repeat_spans(level_df, length)
                break

    joined_df = join_sparse(docs, spans_df, "removed_spans")
    joined_df = joined_df.withColumn(
        "removed_spans", coalesce("removed_spans", array().cast(_SPANS_SCHEMA))
    )
    remove_udf = arrow_udf(
        _remove_spans, "n_words long, n_removed long, kept_text binary"
    ).asNondeterministic()
    result = remove_udf(col("text").cast("binary"), "removed_spans")
    cleaned_df = with_struct_fields(
        joined_df, result, ["n_words", "n_removed", "kept_text"]
    )
    return cleaned_df.withColumn("kept_text", col("kept_text").cast("string"))


def longest_repeats(
    docs: DataFrame, first_length: int = INITIAL_WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``repeat_length``, the largest tested length at which a document has a repeated window.

    Lengths double from ``first_length`` until no window repeats, so the longest repeated passage
    is less than twice this value. The value is 0 if nothing repeats at ``first_length``. Use its
    distribution to choose ``window`` for :func:`remove_repeats`.
    """
    lengths_df = docs.sparkSession.createDataFrame([], "record string, length int")
    for length, level_df in _iter_repeat_levels(
        docs, first_length, first_length, block_bytes, MAX_FAN_OUT
    ):
        lengths_df = lengths_df.union(
            _compute_repeat_spans(level_df, length).select("record", lit(length))
        )
    longest_df = materialize(
        lengths_df.groupBy("record").agg(F.max("length").alias("length")), "longest"
    )
    joined_df = join_sparse(docs, longest_df, "repeat_length")
    return joined_df.withColumn("repeat_length", coalesce("repeat_length", lit(0)))


def _iter_repeat_levels(
    docs: DataFrame, length: int, target_length: int, block_bytes: int, max_fan_out: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length that has repeats, along with a table of the repeated windows.

    Each table is valid only until the next iteration. If doubling would overshoot
    ``target_length``, the two halves overlap to reach it exactly.
    """
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0]
    if not total_bytes:
        return
    limit_arrow_batches(docs.sparkSession)
    exchange = KeyExchange(math.ceil(total_bytes / block_bytes), max_fan_out)
    # Sort within partitions so that a retried task builds the same blocks.
    texts_df = docs.select(record_key().alias("record"), col("text").cast("binary"))
    emit_windows = partial(_emit_initial_windows, length, exchange, block_bytes)
    messages_df = texts_df.sortWithinPartitions("record").mapInArrow(
        emit_windows, MESSAGE_SCHEMA
    )

    with rolling_table("repeated-windows") as save:
        while True:
            with shuffles_released(docs.sparkSession):
                level_df = save(exchange.answers_to(messages_df))
            if not has_repeats(level_df):
                return
            yield length, level_df
            step = (
                min(length, target_length - length)
                if length < target_length
                else length
            )
            messages_df = _extend_windows(level_df, step, exchange)
            length += step


def _emit_initial_windows(
    length: int,
    exchange: KeyExchange,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch[rows]
        for batch in batches
        for rows in iter_text_blocks(batch["text"], block_bytes)
    )
    for block_id, texts in enumerate(blocks, TaskContext.get().partitionId() << 32):
        words = split_words(texts["text"])
        starts = words.window_starts(length)
        hashes = window_hashes(words.hashes(), length)[starts]
        # Leave a gap after each text so its last window cannot extend into the next text.
        positions = starts + offsets_to_parent_indices(words.offsets)[starts]
        first_words = words.offsets[:-1] + np.arange(len(texts))
        text_index = pa.record_batch(
            [texts["record"], first_words], schema=_TEXT_INDEX_SCHEMA
        )
        yield from exchange.parcels_of(block_id, text_index, positions, [hashes])


def _extend_windows(level_df: DataFrame, step: int, exchange: KeyExchange) -> DataFrame:
    """Build messages for windows ``step`` words longer whose prefix and suffix both repeat."""

    def extend_block(responses: pa.Table) -> pa.Table:
        positions, labels = decode_repeats(responses)
        can_extend, suffix_indices = find(positions, positions + step)
        label_pairs = [labels[can_extend], labels[suffix_indices[can_extend]]]
        block_id = responses["block"][0].as_py()
        text_index = decode_metadata(responses, _TEXT_INDEX_SCHEMA)
        messages = exchange.parcels_of(
            block_id, text_index, positions[can_extend], label_pairs
        )
        return pa.Table.from_batches(messages)

    return level_df.groupBy("block").applyInArrow(extend_block, MESSAGE_SCHEMA)


def _compute_repeat_spans(level_df: DataFrame, length: int) -> DataFrame:
    """Return each ``record`` that has repeated windows and the word ``spans`` they cover."""

    def merge_windows(responses: pa.Table) -> pa.Table:
        positions, _ = decode_repeats(responses)
        text_index = decode_metadata(responses, _TEXT_INDEX_SCHEMA)
        first_words = text_index["first_word"].to_numpy()
        text_ids = np.searchsorted(first_words, positions, side="right") - 1
        starts = (positions - first_words[text_ids]).astype(np.int32)

        offsets = run_offsets(
            text_ids, np.cumsum(np.diff(positions, prepend=0) > length)
        )
        bounds = [starts[offsets[:-1]], starts[offsets[1:] - 1] + length]
        text_ids = text_ids[offsets[:-1]]
        offsets = run_offsets(text_ids)
        spans = to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets
        )
        return pa.table(
            {
                "record": text_index["record"].take(text_ids[offsets[:-1]]),
                "spans": spans,
            }
        )

    spans_df = level_df.groupBy("block").applyInArrow(
        merge_windows, f"record string, spans {_SPANS_SCHEMA}"
    )
    with shuffles_released(level_df.sparkSession):
        return materialize(spans_df.distinct(), "repeated-spans")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_block_spans(texts[rows], spans[rows])
            for rows in iter_text_blocks(texts)
        ]
    )


def _remove_block_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    removed_counts = np.zeros(len(texts), np.int64)
    cleaned_texts = texts.to_pylist()
    for row in np.flatnonzero(spans.value_lengths()):
        starts = (
            words.starts[words.offsets[row] : words.offsets[row + 1]]
            - words.text_offsets[row]
        )
        byte_offsets = np.concatenate([[0], starts[1:], [len(cleaned_texts[row])]])
        bounds = [
            0,
            *(bound for span in spans[row].as_py() for bound in span.values()),
            word_counts[row],
        ]
        retained_spans = list(zip(bounds[::2], bounds[1::2]))
        removed_counts[row] = word_counts[row] - sum(
            end - start for start, end in retained_spans
        )
        parts = [
            cleaned_texts[row][byte_offsets[start] : byte_offsets[end]]
            for start, end in retained_spans
        ]
        cleaned_texts[row] = b"".join(parts).rstrip()
    columns = [word_counts, removed_counts, pa.array(cleaned_texts, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])
