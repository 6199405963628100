"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    substring,
    transform,
)
from tokenizers import Tokenizer

from pickmetrics.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets
from pickmetrics.llm.frames import (
    broadcast_object,
    unique_column_name,
    with_struct_fields,
)
from pickmetrics.llm.text import between, make_text_udf

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")
CACHE_SIZE = 1 << 19

_CHUNKS_PER_CALL = 4096


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Replace each document's ``text`` with rows of ``piece``, ``start``, ``length`` and ``ids``.

    ``eos_id`` is appended to every document, so a null or empty text yields a single one-token
    piece. Only documents longer than ``max_tokens`` are split, and only the first piece can be
    shorter than that. ``ids`` is binary with four little-endian bytes per id, and ``start`` is the
    piece's token offset. Special-token strings are encoded as ordinary text. ``tokenizer_path`` is
    read only on the driver.
    """
    encoder = broadcast_object(
        docs.sparkSession,
        CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.value.encode(texts)
        return to_binary_array(
            np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
        )

    ids_col = unique_column_name(docs, "all_ids")
    piece_col = unique_column_name(docs, "cut")
    ids = make_text_udf(tokenize, "binary")(make_valid_utf8("text"))
    encoded_df = docs.withColumn(ids_col, ids).drop("text")
    pieces_df = encoded_df.withColumn(
        piece_col, explode(_split_into_pieces(col(ids_col), max_tokens))
    ).drop(ids_col)
    return with_struct_fields(
        pieces_df, col(piece_col), ["piece", "start", "length", "ids"]
    ).drop(piece_col)


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of previously seen words.

    A byte-level tokenizer never merges across certain word boundaries. Texts are split at those
    boundaries and each distinct *chunk* is tokenized once, which produces the same ids several
    times faster. For other tokenizer types, texts are not split.
    """

    def __init__(self, tokenizer_json: str, memo_size: int = CACHE_SIZE) -> None:
        self._definition = tokenizer_json
        self._cuts_words = _is_byte_level(json.loads(tokenizer_json))
        self._memo_size = memo_size
        self._chunks = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)
        self._tokenizer: Tokenizer | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids for a block of texts and their per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _find_safe_boundaries(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        ids, offsets = flatten_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        if (
            len(self._chunks) > self._memo_size
            or self._ids.nbytes > 64 * self._memo_size
        ):
            by_frequency = np.argsort(-self._uses, kind="stable")
            most_used = np.sort(by_frequency[: len(by_frequency) * 3 // 4])
            self._chunks, self._ids = self._chunks.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used]

        # Use the cache as the probe side so the hash table only holds the block's vocabulary.
        chunk_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(chunk_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[cache_hits]] = cache_hits
        self._uses[cache_hits] += 1

        uncached = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(uncached))
        batches = (
            uncached[i : i + _CHUNKS_PER_CALL]
            for i in range(0, len(uncached), _CHUNKS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
        self._chunks = pa.concat_arrays([self._chunks, uncached])
        self._uses = np.concatenate([self._uses, np.ones(len(uncached), np.int64)])
        return self._ids.take(cache_indices)

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        if self._tokenizer is None:
            # Disable tokenizer parallelism by default: Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        strings = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes_to_offsets(sizes)
        )


def _split_into_pieces(ids: Column, max_tokens: int) -> Column:
    num_tokens = (length(ids) / ID_TYPE.itemsize).cast("long")
    first_end = (num_tokens - 1) % max_tokens + 1

    def build_piece(end: Column, index: Column) -> Column:
        start = greatest(end - max_tokens, lit(0))
        byte_offset, num_bytes = (
            (count * ID_TYPE.itemsize).cast("int") for count in (start, end - start)
        )
        return struct(
            index.alias("piece"),
            start.alias("start"),
            (end - start).alias("length"),
            substring(ids, byte_offset + 1, num_bytes).alias("ids"),
        )

    return transform(sequence(first_end, num_tokens, lit(max_tokens)), build_piece)


def _is_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where the byte-level pre-tokenizer splits in any wider context."""
    is_visible = between(data, "!", "~")
    is_letter = between(data | 0x20, "a", "z")
    is_punctuation = is_visible & ~is_letter & ~between(data, "0", "9")
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    starts_visible = is_visible | (data > 0xC2) & ((data < 0xE1) | (data > 0xE3))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & starts_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == 0x0A) & starts_visible[2:]
    return is_boundary
