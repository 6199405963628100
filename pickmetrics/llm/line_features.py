"""Per-line feature extraction for the quality classifier.

Each feature is a small integer, such as a binned length or ratio. The features do not depend on
any language's vocabulary, so one model can serve a multilingual corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pickmetrics.llm.arrays import offsets_to_parent_indices, run_offsets, sum_lists
from pickmetrics.llm.text import Words, split_words, window_hashes

FEATURES = (
    "length",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
    "beyond_ascii",
    "short_words",
    "stutter",
    "repeated_phrases",
    "first_character",
    "last_character",
)
BINS = 16

_CHARACTER_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
)
_LOWER = 0
_SYMBOL = len(_CHARACTER_KINDS)
_BEYOND_ASCII = len(_CHARACTER_KINDS) + 1
_RATIO_BIN_EDGES = (
    1e-9,
    0.01,
    0.02,
    0.04,
    0.07,
    0.1,
    0.15,
    0.2,
    0.3,
    0.4,
    0.5,
    0.65,
    0.8,
    0.95,
)
_WORD_LENGTH_BIN_EDGES = (2, 3, 3.5, 4, 4.5, 5, 5.5, 6, 7, 8, 10, 13, 20, 40)


@dataclass(frozen=True)
class LineFeatures:
    """Feature ``bins`` and byte ``lengths`` of non-blank lines, with per-text ``offsets``."""

    bins: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract line features from a block of texts. Null or blank texts produce no lines."""
    words = split_words(texts)
    line_breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    line_offsets = np.union1d(words.offsets, line_breaks)
    word_counts = np.diff(line_offsets)
    starts = words.starts[line_offsets[:-1]]
    ends = words.ends[line_offsets[1:] - 1]
    word_lengths = words.ends - words.starts
    word_bytes = sum_lists(word_lengths, line_offsets)

    char_kinds = np.frombuffer(
        words.data.tobytes().translate(_build_character_kind_table()), np.uint8
    )
    byte_offsets = np.append(starts, len(char_kinds))
    byte_ratios = [
        sum_lists(char_kinds == kind, byte_offsets, np.int32) / word_bytes
        for kind in range(1, _BEYOND_ASCII + 1)
    ]

    word_ids, _ = words.encoded()
    is_adjacent_duplicate = np.diff(word_ids, prepend=-1) == 0
    is_adjacent_duplicate[line_offsets[:-1]] = False
    is_short = (word_lengths <= 3) & (char_kinds[words.ends - 1] == _LOWER)
    flags = (is_short, is_adjacent_duplicate, _in_repeated_phrase(words, word_ids))
    word_ratios = [sum_lists(flag, line_offsets) / word_counts for flag in flags]

    columns = [
        np.minimum(np.log2(ends - starts), BINS - 1),
        np.digitize(word_bytes / word_counts, _WORD_LENGTH_BIN_EDGES),
        *(
            np.digitize(ratio, _RATIO_BIN_EDGES)
            for ratio in (*byte_ratios, *word_ratios)
        ),
        char_kinds[starts],
        char_kinds[ends - 1],
    ]
    bins = np.column_stack(columns).astype(np.uint8)
    return LineFeatures(
        bins, ends - starts, np.searchsorted(line_offsets, words.offsets)
    )


def _build_character_kind_table() -> bytes:
    table = np.where(np.arange(256) < 0x80, _SYMBOL, _BEYOND_ASCII).astype(np.uint8)
    table[list(b" \t\n\v\f\r")] = _LOWER
    for kind, characters in enumerate(_CHARACTER_KINDS):
        table[list(characters)] = kind
    return table.tobytes()


def _in_repeated_phrase(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text."""
    starts = words.window_starts(3)
    trigram_hashes = window_hashes(
        (offsets_to_parent_indices(words.offsets) << 32 | word_ids).view(np.uint64), 3
    )[starts]
    order = np.argsort(trigram_hashes)
    counts = np.diff(run_offsets(trigram_hashes[order]))
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[order[np.repeat(counts > 1, counts)], None] + np.arange(3)] = True
    return is_covered
