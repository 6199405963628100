"""Vectorized word splitting and hashing over blocks of texts.

A *word* is a sequence of characters delimited by ASCII whitespace. A *term* is a lowercased
sequence of letters and digits, used for comparisons that ignore case and punctuation.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_extract_all

from pickmetrics.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets
from pickmetrics.llm.frames import limit_arrow_batches

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Latin-1 symbols, general punctuation and CJK punctuation in UTF-8, as
# (lead byte, min second byte, max second byte, length in bytes).
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)


@dataclass(frozen=True)
class Words:
    """The words in a block of texts, stored as byte ranges into ``data``.

    ``text_offsets`` holds the per-text byte offsets, and ``offsets`` the per-text word offsets.
    """

    data: np.ndarray
    in_word: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def values(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        return to_binary_array(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )

    def encoded(self) -> tuple[np.ndarray, pa.BinaryArray]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.values().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        indices, dictionary = self.encoded()
        return hash_byte_strings(dictionary)[indices]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word window that fits within one text."""
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        return np.flatnonzero(np.arange(length, len(self.starts) + length) <= text_ends)


def split_words(texts: pa.Array) -> Words:
    """Split a block of texts into words."""
    data, text_offsets = flatten_bytes(texts)
    return _words_from_mask(
        data, text_offsets, (data != 0x20) & ~between(data, "\t", "\r")
    )


def split_terms(texts: pa.Array) -> Words:
    """Split a block of texts into lowercased terms."""
    data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
    in_term = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    for lead_byte, low, high, size in _MULTIBYTE_PUNCTUATION:
        positions = np.flatnonzero(data == lead_byte)
        positions = positions[
            (data[positions + 1] >= low) & (data[positions + 1] <= high)
        ]
        in_term[positions[:, None] + np.arange(size)] = False
    return _words_from_mask(data, text_offsets, in_term)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def hash_byte_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of each complete sliding window of ``length`` words."""
    num_windows = max(len(word_hashes) - length + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(length):
        hashes += word_hashes[offset : offset + num_windows]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, about ``block_bytes`` per slice, to bound task memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    block_starts = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // block_bytes)) + 1
    )
    block_offsets = [0, *block_starts.tolist(), len(texts)]
    for block in map(slice, block_offsets, block_offsets[1:]):
        yield block
        # Arrow's pool would otherwise retain the memory freed by the previous block.
        pa.default_memory_pool().release_unused()


def make_text_udf(
    block_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function returning one ``return_type`` value per text in a block."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [block_fn(texts[block]) for block in iter_text_blocks(texts)]
        )

    limit_arrow_batches(SparkSession.active())
    apply.__name__ = block_fn.__name__
    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def extract_words(text: Column) -> Column:
    """Split a text column into an array of words using only built-in Spark functions."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def _words_from_mask(
    data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        data, in_word, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )
