"""Detect benchmark contamination in training text using BM25 retrieval and n-gram verification.

Benchmark items are indexed with their BM25 weights (Robertson and Zaragoza, 2009), normalized so
that a query containing all of an item's terms scores 1. Each document is split into overlapping
passages, long enough for any item to fit entirely in one, and each passage is used as a query.
Items that reach the score threshold are then verified by the n-gram overlap of their question and
answer with the document, which distinguishes a leak from shared vocabulary.

The corpus is never shuffled. Matching ignores case and punctuation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    log1p,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pickmetrics.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from pickmetrics.llm.frames import broadcast_object
from pickmetrics.llm.text import split_terms, make_text_udf, extract_words
from pickmetrics.llm.wand import BlockMaxIndex
from pickmetrics.operators.skew import skew_join, add_running_sums
from pickmetrics.workspace import materialize, temporary_table

_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)
_LEAKS_SCHEMA = "array<struct<item_id long, score double, question_overlap double, answer_overlap double>>"
_FULL_SCORE = 1 << 24


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection thresholds and the index size limit.

    An item is a candidate if it scores at least ``min_score``. It has leaked if the document covers
    at least ``min_overlap`` of both its question terms and its answer terms, counting only n-grams
    of ``run_terms`` terms (a shorter question or answer must match in full). An index ends with the
    item that brings it to ``max_index_terms`` terms, which bounds the broadcast size. Each
    additional index requires another pass over the corpus.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    run_terms: int = 3
    k1: float = 1.2
    b: float = 0.75
    max_index_terms: int = 1_000_000


def split_items(benchmark_df: DataFrame) -> DataFrame:
    """Add ``question`` and ``answer`` columns by splitting each item's ``text``.

    The question runs through the last word that ends in '?'. If there is none, the last third of
    the words is used as the answer.
    """
    words = extract_words(col("text"))
    question_ends = transform(words, lambda word, i: when(word.endswith("?"), i + 1))
    split_pos = coalesce(
        array_max(question_ends), size(words) - (size(words) / 3).cast("int")
    )
    parts = {
        "question": F.slice(words, 1, split_pos),
        "answer": F.slice(words, split_pos + 1, size(words)),
    }
    return benchmark_df.withColumns(
        {name: array_join(part, " ") for name, part in parts.items()}
    )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add a ``leaks`` array, sorted by item, and a ``contaminated`` flag to each document.

    ``items_df`` has ``item_id``, ``question`` and ``answer``. Each leak has the item's id, its best
    score across the document's passages, and the question and answer overlaps. Null or blank text
    has no leaks. A null or blank question or answer counts as matched, an item with no terms
    matches nothing, and items are deduplicated.
    """
    result_df = docs_df.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    index = None
    for batch in _iter_weighted_item_batches(items_df, config):
        if index is not None:
            result_df = materialize(result_df, "leaks")
            index.unpersist()
        index = broadcast_object(docs_df.sparkSession, _ItemIndex(batch, config))
        result_df = result_df.withColumn(
            "leaks", sort_array(concat("leaks", _build_leaks_column(index)))
        )
    return result_df.withColumn("contaminated", size("leaks") > 0)


def _build_leaks_column(index: Broadcast) -> Column:
    def detect_leaks(texts: pa.Array) -> pa.Array:
        return index.value.leaks_in(texts)

    return make_text_udf(detect_leaks, _LEAKS_SCHEMA)(make_valid_utf8("text"))


def _iter_weighted_item_batches(
    items_df: DataFrame, config: LeakSearchConfig
) -> Iterator[pa.Table]:
    """Yield items with their BM25 term ``weights``, in batches sized for one index."""

    def tokenize(texts: pa.Array) -> pa.Array:
        terms = split_terms(texts)
        return to_list_array(terms.values(), terms.offsets)

    tokenize_udf = make_text_udf(tokenize, "array<binary>")
    term_cols = [
        tokenize_udf(make_valid_utf8(part)).alias(part)
        for part in ("question", "answer")
    ]
    length = size("question") + size("answer")
    deduped_df = (
        items_df.select("item_id", *term_cols).distinct().withColumn("length", length)
    )
    items_df = materialize(
        deduped_df.withColumn("item", monotonically_increasing_id()), "items"
    )
    items_df = items_df.filter("length > 0")
    num_items, total_terms = items_df.agg(count("*"), F.sum("length")).first()
    if not num_items:
        return

    terms_df = items_df.select(
        "item", "length", explode(concat("question", "answer")).alias("term")
    )
    postings_df = terms_df.groupBy("item", "length", "term").agg(
        count("*").alias("uses")
    )
    idf = log1p((num_items - count("*") + 0.5) / (count("*") + 0.5)).alias("rarity")
    length_norm = config.k1 * (
        1 - config.b + config.b * col("length") * num_items / total_terms
    )
    weight = col("rarity") * col("uses") * (config.k1 + 1) / (col("uses") + length_norm)
    scaled_weight = ceil(
        _FULL_SCORE * weight / F.sum(weight).over(Window.partitionBy("item"))
    )
    weights_df = (
        skew_join(postings_df, postings_df.groupBy("term").agg(idf), ["term"])
        .withColumn("weight", scaled_weight)
        .groupBy("item")
        .agg(collect_list(struct("term", "weight")).alias("weights"))
    )

    # The upper bits of monotonically_increasing_id() hold the partition id.
    sum_cols = {"terms_so_far": col("length")}
    cumulative_df = add_running_sums(
        items_df, [], ["item"], sum_cols, shiftright("item", 33)
    )
    batch_id = floor((col("terms_so_far") - col("length")) / config.max_index_terms)
    with temporary_table(
        cumulative_df.join(weights_df, "item"), "weighted-items"
    ) as weighted_df:
        for i in range(math.ceil(total_terms / config.max_index_terms)):
            if len(table := weighted_df.filter(batch_id == i).toArrow()):
                yield table


class _ItemIndex:
    """An inverted index over a batch of items, with their questions and answers as term ids."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig) -> None:
        weights = items["weights"].combine_chunks()
        terms = weights.flatten().field("term").dictionary_encode()
        self._index = BlockMaxIndex(
            terms.indices.to_numpy().astype(np.int64),
            weights.value_parent_indices().to_numpy(),
            weights.flatten().field("weight").to_numpy(),
        )
        self._vocabulary = terms.dictionary
        self._ids = items["item_id"].to_pylist()
        self._parts = [
            self._numbered(items[part].combine_chunks())
            for part in ("question", "answer")
        ]
        self._stride = max(pc.max(items["length"]).as_py(), 32)
        self._search = config

    def leaks_in(self, texts: pa.Array) -> pa.Array:
        """Return the verified leaks for each text in a batch."""
        terms = split_terms(texts)
        term_ids = (
            pc.index_in(terms.values(), self._vocabulary).fill_null(-1).to_numpy()
        )
        counts, leaks = np.zeros(len(texts), np.int64), []
        for doc_idx, item_idx, score in self._retrieve(
            term_ids, terms.offsets
        ).tolist():
            doc_terms = term_ids[terms.offsets[doc_idx] : terms.offsets[doc_idx + 1]]
            overlaps = [
                self._overlap(part[item_idx].values.to_numpy(), doc_terms)
                for part in self._parts
            ]
            if min(overlaps) >= self._search.min_overlap:
                counts[doc_idx] += 1
                leaks.append(
                    (self._ids[item_idx], min(score / _FULL_SCORE, 1.0), *overlaps)
                )
        return to_list_array(
            pa.array(leaks, _LEAK_ARROW_TYPE), sizes_to_offsets(counts)
        )

    def _numbered(self, term_lists: pa.ListArray) -> pa.ListArray:
        sizes = term_lists.value_lengths().to_numpy()
        return to_list_array(
            pc.index_in(term_lists.flatten(), self._vocabulary), sizes_to_offsets(sizes)
        )

    def _retrieve(self, term_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return sorted (document, item, best score) rows, querying with two-stride passages."""
        num_strides = -(-np.diff(offsets) // self._stride)
        passage_offsets = sizes_to_offsets(np.maximum(num_strides - 1, 1))
        in_vocab = np.flatnonzero(term_ids >= 0)
        doc_indices = offsets_to_parent_indices(np.searchsorted(in_vocab, offsets))
        passage_ids = (
            passage_offsets[doc_indices]
            + (in_vocab - offsets[doc_indices]) // self._stride
        )
        in_current = passage_ids < passage_offsets[doc_indices + 1]
        in_previous = passage_ids > passage_offsets[doc_indices]
        query_ids = np.concatenate(
            [passage_ids[in_current], passage_ids[in_previous] - 1]
        )
        query_terms = term_ids[
            np.concatenate([in_vocab[in_current], in_vocab[in_previous]])
        ]

        hits = self._index.search(
            query_ids, query_terms, max(int(self._search.min_score * _FULL_SCORE), 1)
        )
        hits[:, 0] = offsets_to_parent_indices(passage_offsets)[hits[:, 0]]
        hits = hits[np.lexsort(hits.T[::-1])]
        return hits[run_offsets(hits[:, 0], hits[:, 1])[1:] - 1]

    def _overlap(self, part_terms: np.ndarray, doc_terms: np.ndarray) -> float:
        """Return the fraction of ``part_terms`` covered by n-grams shared with ``doc_terms``."""
        if not len(part_terms):
            return 1.0
        ngram_size = min(self._search.run_terms, len(part_terms))
        starts = np.flatnonzero(
            np.isin(doc_terms[: max(len(doc_terms) - ngram_size + 1, 0)], part_terms)
        )
        doc_ngrams = set(
            map(tuple, doc_terms[starts[:, None] + np.arange(ngram_size)].tolist())
        )
        is_covered = np.zeros(len(part_terms), bool)
        for start in range(len(part_terms) - ngram_size + 1):
            if tuple(part_terms[start : start + ngram_size].tolist()) in doc_ngrams:
                is_covered[start : start + ngram_size] = True
        return is_covered.mean()
