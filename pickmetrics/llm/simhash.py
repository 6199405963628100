"""Near-duplicate detection using SimHash (Charikar, 2002) and a byte-position inverted index.

Two fingerprints within Hamming distance ``k`` match in at least ``8 - k`` of their eight bytes.
The index maps each (position, byte) to a posting list of fingerprints. Scanning the lists counts
the matching bytes of each pair, and pairs with at least ``8 - k`` get an exact distance check.

A global index would have only 2,048 posting lists, each growing with the corpus, so the index is
partitioned. A qualifying pair has at least half of its matching bytes in either the lower or the
upper half of the fingerprint. It therefore shares a *cell*: the bucket of fingerprints that match
on that *band* of byte positions. Each cell indexes the remaining positions. Oversized cells are
split into tiles and each tile pair is compared separately, which keeps tasks small without missing
any matches.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from pickmetrics.analytics.components import connected_components, find_component_roots
from pickmetrics.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    sum_lists,
)
from pickmetrics.llm.frames import record_key, unique_column_name
from pickmetrics.llm.text import Words, split_words, make_text_udf
from pickmetrics.operators.skew import skew_join
from pickmetrics.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
TILE_SIZE = 512

_TILE_PAIR_KEYS = ("cell", "low_tile", "high_tile")
_PAIRS_PER_BATCH = 1 << 20
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a long.

    A bit is set if it is set in more than half of the XXH64 shingle hashes. Shingles are
    space-joined word n-grams with ASCII letters lowercased. A text shorter than ``shingle_words``
    has one shingle, and a null or blank text has fingerprint 0.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        return pa.array(_majority_bits(*_shingle_hashes(words, shingle_words)))

    return make_text_udf(fingerprints, "long")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and is null only if all of its
    ids are null. Texts without words share fingerprint 0 and therefore form one group.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    groups_df = skew_join(
        fingerprints_df,
        _find_representatives(fingerprints_df, max_distance),
        ["fingerprint"],
    )
    return groups_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, choosing the smallest id."""
    key_col = unique_column_name(docs, "record")
    row_num_col = unique_column_name(docs, "copy")
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    representatives_df = _find_representatives(fingerprints_df, max_distance).filter(
        "first = leader"
    )
    selected_df = docs.withColumn(key_col, record_key()).join(
        representatives_df.select(col("leader.record").alias(key_col)),
        key_col,
        "left_semi",
    )
    ranked_df = selected_df.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return ranked_df.filter(col(row_num_col) == 1).drop(key_col, row_num_col)


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the near-duplicate graph.

    ``fingerprints_df`` must be unique on ``fingerprint``. Each task reduces its matching pairs to
    a spanning forest, so a large cluster of near-duplicates does not emit an edge per pair.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("close fingerprints must share a byte: max_distance is 0 to 7")
    bands = _band_positions(8 - max_distance)
    band_keys = array(
        *(_band_key(band_index, band) for band_index, band in enumerate(bands))
    )
    banded_df = fingerprints_df.select("fingerprint", explode(band_keys).alias("cell"))

    tile_counts_df = banded_df.groupBy("cell").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiled_df = skew_join(
        banded_df, tile_counts_df.filter("tiles > 1"), ["cell"], "left"
    ).fillna(1, "tiles")
    tile = pmod(xxhash64("fingerprint"), "tiles").alias("tile")
    other_tile = explode(sequence(lit(0), col("tiles") - 1)).alias("partner")
    tile_pairs_df = tiled_df.select(
        "fingerprint", "cell", tile, other_tile
    ).withColumns(
        {"low_tile": least("tile", "partner"), "high_tile": greatest("tile", "partner")}
    )
    partitioned_df = tile_pairs_df.drop("partner").repartition(*_TILE_PAIR_KEYS)
    build_edges = partial(_link_tile_pairs, bands, max_distance)
    return partitioned_df.sortWithinPartitions(*_TILE_PAIR_KEYS, "tile").mapInArrow(
        build_edges, "a long, b long"
    )


def _shingle_hashes(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles in a block and their per-text offsets."""
    joined_words = pc.binary_join(
        to_list_array(words.values(), np.array([0, len(words.starts)])), b" "
    )
    byte_offsets = sizes_to_offsets(words.ends - words.starts + 1)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)

    data = joined_words[0].as_py()
    shingles = [
        data[a:b]
        for a, b in zip(
            byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist()
        )
    ]
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    return np.fromiter(hashes, np.uint64, len(shingles)), sizes_to_offsets(
        shingle_counts
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes.

    Counts eight bit positions at once, one per byte lane of a uint64, in chunks of at most 255
    hashes so that no lane overflows.
    """
    chunk_offsets = np.union1d(offsets, np.arange(0, len(hashes), 255))
    lanes = [
        sum_lists(hashes >> bit & _LOW_BIT_OF_EACH_BYTE, chunk_offsets, np.uint64)
        for bit in range(8)
    ]
    chunk_counts = np.stack(
        [lane.astype("<u8").view(np.uint8) for lane in lanes], -1
    ).reshape(-1, 64)
    bit_counts = sum_lists(chunk_counts, np.searchsorted(chunk_offsets, offsets))
    is_set = 2 * bit_counts > np.diff(offsets)[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    keyed_df = docs.select("doc_id", record_key().alias("record"), "text")
    return materialize(keyed_df.select("doc_id", "record", fingerprint), "fingerprints")


def _find_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint's ``first`` document and component representative (``leader``)."""
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "record")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )

    edges_df = link_fingerprints(distinct_df, max_distance)
    nodes_df = connected_components(
        edges_df.select(*(col(endpoint).cast("string") for endpoint in "ab"))
    )
    linked_df = distinct_df.join(
        nodes_df.withColumn("fingerprint", col("node").cast("long")), "fingerprint"
    )
    representatives_df = linked_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    mapping_df = skew_join(linked_df, representatives_df, ["component"]).select(
        "fingerprint", "leader"
    )
    result_df = distinct_df.join(mapping_df, "fingerprint", "left")
    return result_df.withColumn("leader", coalesce("leader", "first"))


def _band_positions(matching_bytes: int) -> list[tuple[int, ...]]:
    """Return bands such that any ``matching_bytes`` positions contain at least one whole band."""
    band_size = min(math.ceil(matching_bytes / 2), matching_bytes - 1)
    return sorted(
        {*combinations(range(4), band_size), *combinations(range(4, 8), band_size)}
    )


def _band_key(band_index: int, band: tuple[int, ...]) -> Column:
    """Pack the band index into the high 32 bits of a long and the band's bytes into the low 32."""
    key = lit(band_index << 32).cast("long")
    for i, position in enumerate(band):
        byte = shiftright("fingerprint", 8 * position).bitwiseAND(0xFF)
        key += shiftleft(byte, 8 * i)
    return key


def _link_tile_pairs(
    routes: list[tuple[int, ...]], max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    indexed_positions = np.array(
        [[pos for pos in range(8) if pos not in band] for band in routes]
    )
    min_matches = 8 - max_distance - len(routes[0])
    for table, group_offsets in _rebatch_by_tile_pair(batches):
        fingerprints = table["fingerprint"].to_numpy()
        positions = indexed_positions[table["cell"].to_numpy() >> 32]
        posting_keys = (
            offsets_to_parent_indices(group_offsets)[:, None] << 11 | positions << 8
        )
        posting_keys |= fingerprints[:, None] >> 8 * positions & 0xFF
        is_same_tile = pc.equal(table["low_tile"], table["high_tile"]).to_numpy()

        roots = np.arange(len(fingerprints))
        for a, b in _iter_candidate_pairs(
            posting_keys, table["tile"].to_numpy(), is_same_tile, min_matches
        ):
            is_match = (
                np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
                <= max_distance
            )
            roots = find_component_roots(
                len(roots), roots[a[is_match]], roots[b[is_match]]
            )[roots]
        is_linked = fingerprints[roots] != fingerprints
        yield pa.record_batch(
            {"a": fingerprints[roots][is_linked], "b": fingerprints[is_linked]}
        )


def _iter_candidate_pairs(
    posting_keys: np.ndarray,
    tiles: np.ndarray,
    is_same_tile: np.ndarray,
    min_matches: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs that share at least ``min_matches`` posting lists.

    When comparing two different tiles, only cross-tile pairs are generated.
    """
    num_rows, keys_per_row = posting_keys.shape
    postings = np.argsort(posting_keys.ravel(), kind="stable")
    sorted_keys = posting_keys.ravel()[postings]
    row_ids = postings // keys_per_row

    def get_run_ends(*columns: np.ndarray) -> np.ndarray:
        offsets = run_offsets(*columns)
        return np.repeat(offsets[1:], np.diff(offsets))

    next_indices = np.arange(1, len(postings) + 1)
    starts, sizes = np.empty((2, num_rows, keys_per_row), np.int64)
    starts.flat[postings] = np.where(
        is_same_tile[row_ids], next_indices, get_run_ends(sorted_keys, tiles[row_ids])
    )
    sizes.flat[postings] = get_run_ends(sorted_keys) - starts.flat[postings]

    batch_offsets = run_offsets(np.cumsum(sizes.sum(axis=1)) // _PAIRS_PER_BATCH)
    for rows in map(slice, batch_offsets, batch_offsets[1:]):
        left = np.repeat(np.arange(num_rows)[rows], sizes[rows].sum(axis=1))
        right = row_ids[concat_ranges(starts[rows].ravel(), sizes[rows].ravel())]
        pairs, match_counts = np.unique(left * num_rows + right, return_counts=True)
        yield np.divmod(pairs[match_counts >= min_matches], num_rows)


def _rebatch_by_tile_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted input so no tile pair is split, yielding each table and its group offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        group_offsets = run_offsets(
            *(table[name].to_numpy() for name in _TILE_PAIR_KEYS)
        )[:-1]
        yield table[: group_offsets[-1]], group_offsets
        pending = table[group_offsets[-1] :].to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.array([0, len(table)])
