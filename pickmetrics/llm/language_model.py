"""Score documents by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context, and the log-probabilities
are summed. The model is trained on the full corpus: Spark counts every word, and each document is
used in one training round. In each round, every task trains a local copy of the network on its
partition, and the updates are combined by federated averaging (McMahan et al., 2017).

The network predicts a *shortlist* of frequent words plus one unknown class for all rare words
(Schwenk, 2007). That class's probability is split among the rare words by count, using the
*lexicon*, a table that grows with the corpus and is only accessed through joins. Each count is
discounted by one, the masked occurrence, and the discounted mass is redistributed by a byte-level
spelling model (Ney et al., 1994). This keeps an occurrence from raising its own probability and
penalizes gibberish for every byte.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    try_divide,
    xxhash64,
)

from pickmetrics.functions.arithmetic import clamp
from pickmetrics.llm.arrays import (
    to_list_array,
    flatten_bytes,
    offsets_to_parent_indices,
    sum_lists,
)
from pickmetrics.llm.frames import (
    limit_arrow_batches,
    broadcast_object,
    shuffles_released,
)
from pickmetrics.llm.text import (
    Words,
    iter_text_blocks,
    hash_byte_strings,
    split_words,
    make_text_udf,
)
from pickmetrics.llm.window_network import (
    PADDING_ID,
    CONTEXT_RADIUS,
    VOCABULARY_SIZE,
    WindowNetwork,
    initialize_weights,
)
from pickmetrics.workspace import materialize, temporary_table

# Cumulative fraction of documents trained on after each round. Early rounds are short because
# local models diverge the most when they start from random weights.
ROUND_FRACTIONS = (0.05, 0.25, 1.0)
MAX_WORD_BYTES = 100

_UNKNOWN_ID = 0
_MAX_EXPONENT = 709
_WEIGHT_SLICES = 64
_TASKS_PER_GROUP = 1024
_COUNTING_BLOCK_BYTES = 8 << 20
# Gains are rounded to multiples of this step so that their sum is independent of order.
_GAIN_STEP = 2.0**-16
_SCORE_SCHEMA = "n_tokens long, log_likelihood double, rare array<long>"


@dataclass(frozen=True)
class ShortlistModel:
    """The fixed-size part of the model, broadcast to every task.

    The first entry of ``vocabulary`` and ``counts`` represents all rare words, and ``rare_words``
    is their distinct count. ``spelling`` holds the log-probabilities of the 256 byte values and
    the end-of-word symbol. ``weights`` holds the network weights.
    """

    vocabulary: pa.Array
    counts: np.ndarray
    rare_words: int
    spelling: np.ndarray
    weights: np.ndarray

    def inputs_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word IDs with padding around each text, and the positions of the words."""
        targets = np.arange(len(words.starts)) + CONTEXT_RADIUS * (
            offsets_to_parent_indices(words.offsets) + 1
        )
        inputs = np.full(len(targets) + CONTEXT_RADIUS * len(words.offsets), PADDING_ID)
        inputs[targets] = pc.index_in(words.values(), self.vocabulary).fill_null(
            _UNKNOWN_ID
        )
        return inputs, targets

    def read(self, words: Words) -> pa.StructArray:
        """Return each text's word count, log-likelihood before gains, and rare word hashes."""
        inputs, targets = self.inputs_of(words)
        log_probs = self._network.log_chances(inputs, targets)
        rare_indices = np.flatnonzero(inputs[targets] == _UNKNOWN_ID)
        rare_words = words.values().take(rare_indices)
        log_probs[rare_indices] += self._log_spelled_uses(rare_words) - math.log(
            self.counts[_UNKNOWN_ID]
        )
        hashes = to_list_array(
            hash_byte_strings(rare_words).view(np.int64),
            np.searchsorted(rare_indices, words.offsets),
        )
        columns = [
            np.diff(words.offsets),
            sum_lists(log_probs, words.offsets, np.float64),
            hashes,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "log_likelihood", "rare"]
        )

    def gains(self, word_counts: pa.RecordBatch) -> pa.RecordBatch:
        """Compute lexicon rows for the rare words in a batch. ``uses`` must be at least 2."""
        rare_counts = word_counts.filter(
            pc.invert(pc.is_in(word_counts["word"], self.vocabulary))
        )
        log_odds = np.log(rare_counts["uses"].to_numpy() - 1) - self._log_spelled_uses(
            rare_counts["word"]
        )
        gains = np.round(np.logaddexp(0, log_odds) / _GAIN_STEP) * _GAIN_STEP
        return pa.record_batch(
            {
                "word": hash_byte_strings(rare_counts["word"]).view(np.int64),
                "gain": gains,
            }
        )

    def _log_spelled_uses(self, words: pa.Array) -> np.ndarray:
        """Return the log of the pseudo-count that the spelling model assigns to each word."""
        data, offsets = flatten_bytes(words)
        spelling_log_probs = sum_lists(self.spelling.take(data), offsets, np.float64)
        return spelling_log_probs + self.spelling[-1] + math.log(self.rare_words + 1)

    @cached_property
    def _network(self) -> WindowNetwork:
        return WindowNetwork(self.weights, self.counts)


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A ``shortlist`` model and a ``lexicon`` of all other words that occur more than once.

    The lexicon stores a 64-bit hash of each ``word`` and the log-probability ``gain`` from its
    count. Words that occur only once have zero gain and are omitted.
    """

    shortlist: ShortlistModel
    lexicon: DataFrame


def train_model(
    docs: DataFrame,
    rounds: Sequence[float] = ROUND_FRACTIONS,
    shortlist_size: int = VOCABULARY_SIZE - 1,
) -> MaskedLanguageModel:
    """Count the words in the corpus and train the network for one epoch.

    The driver holds only the fixed-size shortlist and weights. The weights depend slightly on the
    input partitioning. If the input has no words, the returned model is untrained.
    """
    if not 0 < shortlist_size < VOCABULARY_SIZE:
        raise ValueError(f"shortlist_size must be 1 to {VOCABULARY_SIZE - 1}")
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(
        col("text").cast("binary"), xxhash64("doc_id", "text").alias("lot")
    )
    hash_fraction = pmod("lot", lit(1 << 20)) / (1 << 20)
    with shuffles_released(docs.sparkSession):
        with temporary_table(
            _count_words(texts.select("text")), "words"
        ) as word_counts:
            shortlist = _init_shortlist(word_counts, shortlist_size)
            lexicon = _build_lexicon(word_counts, shortlist)
        for low, high in pairwise([0, *rounds]):
            round_texts = texts.filter(
                (hash_fraction >= low) & (hash_fraction < high)
            ).select("text")
            weights = shortlist.weights + _average_weight_updates(
                round_texts, shortlist
            )
            shortlist = replace(shortlist, weights=weights)
    return MaskedLanguageModel(shortlist, lexicon)


def score_fluency(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity``.

    Perplexity is low for typical text and is capped to avoid overflow on extremely long words.
    Null or blank text has no tokens, a log-likelihood of 0 and a null perplexity. Duplicate rows
    are preserved. All other columns are materialized to shared storage and shuffled once, so drop
    any that are not needed downstream.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model.shortlist)

    def pseudo_likelihood(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.read(split_words(texts))

    base_score = make_text_udf(pseudo_likelihood, _SCORE_SCHEMA)("text").alias(
        "reading"
    )
    document = struct("*").dropFields("text").alias("document")
    scored_docs = docs.select(document, "text").select("document", base_score)
    row_id = monotonically_increasing_id().alias("row")
    base_scores = materialize(
        scored_docs.select(row_id, "document", "reading.*"), "readings"
    )

    # This join has no hot keys because the most frequent words are in the shortlist.
    matches = base_scores.select("row", explode("rare").alias("word")).join(
        model.lexicon, "word"
    )
    with shuffles_released(docs.sparkSession):
        gains = materialize(
            matches.groupBy("row").agg(F.sum("gain").alias("gain")), "gains"
        )

    log_likelihood = col("log_likelihood") + coalesce("gain", lit(0.0))
    perplexity = exp(clamp(-try_divide(log_likelihood, "n_tokens"), 0, _MAX_EXPONENT))
    scored_row = (
        col("document")
        .withField("n_tokens", col("n_tokens"))
        .withField("log_likelihood", log_likelihood)
        .withField("pseudo_perplexity", perplexity)
    )
    return (
        base_scores.join(gains, "row", "left")
        .select(scored_row.alias("scored"))
        .select("scored.*")
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_blocks(batch["text"], _COUNTING_BLOCK_BYTES):
                block_counts = pc.value_counts(
                    split_words(batch["text"][rows]).values()
                )
                yield pa.record_batch(block_counts.flatten(), ["word", "uses"])

    partial_counts = texts.mapInArrow(count_words, "word binary, uses long")
    # Counts are pre-aggregated per block; another map-side aggregation costs more than it saves.
    return (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )


def _init_shortlist(word_counts: DataFrame, size: int) -> ShortlistModel:
    distinct_count, total_count = word_counts.agg(F.count("*"), F.sum("uses")).first()
    top_words = _collect_top_words(
        word_counts.filter(length("word") <= MAX_WORD_BYTES), size
    )
    vocabulary = pa.array([b"", *(word for word, _ in top_words)], pa.binary())
    counts = np.array([0, *(count for _, count in top_words)], float)
    counts[_UNKNOWN_ID] = (total_count or 0) - counts.sum() + 1
    byte_counts = (
        np.append(
            np.bincount(flatten_bytes(vocabulary)[0], minlength=256), len(top_words)
        )
        + 1
    )
    spelling = np.log(byte_counts) - math.log(byte_counts.sum())
    return ShortlistModel(
        vocabulary,
        counts,
        distinct_count - len(top_words),
        spelling,
        initialize_weights(),
    )


def _build_lexicon(word_counts: DataFrame, shortlist: ShortlistModel) -> DataFrame:
    broadcast_model = broadcast_object(word_counts.sparkSession, shortlist)

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(broadcast_model.value.gains, batches)

    gains = word_counts.filter("uses > 1").mapInArrow(
        compute_gains, "word long, gain double"
    )
    lexicon = materialize(gains, "lexicon")
    broadcast_model.unpersist()
    return lexicon


def _collect_top_words(word_counts: DataFrame, limit: int) -> list[Row]:
    """Collect the top words, finding the cutoff first to avoid fetching every task's top N."""
    min_frequency, cumulative_words = 0, 0
    for min_frequency, num_words in (
        word_counts.groupBy("uses").count().orderBy(desc("uses")).take(limit)
    ):
        if (cumulative_words := cumulative_words + num_words) >= limit:
            break
    return (
        word_counts.filter(col("uses") >= min_frequency)
        .orderBy(desc("uses"), "word")
        .take(limit)
    )


def _average_weight_updates(texts: DataFrame, shortlist: ShortlistModel) -> np.ndarray:
    """Train on each partition and average the weight updates, weighted by word count."""
    broadcast_model = broadcast_object(texts.sparkSession, shortlist)
    # Interleave the slices because frequent words' embeddings, which change most, are contiguous.
    slices = [slice(start, None, _WEIGHT_SLICES) for start in range(_WEIGHT_SLICES)]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_model, num_words = broadcast_model.value, 0
        network = WindowNetwork(base_model.weights, base_model.counts)
        for batch in batches:
            for rows in iter_text_blocks(batch["text"]):
                inputs, targets = base_model.inputs_of(split_words(batch["text"][rows]))
                network.learn(inputs, targets)
                num_words += len(targets)
        if num_words:
            deltas = [
                (network.weights[part] - base_model.weights[part]).tobytes()
                for part in slices
            ]
            columns = [
                np.arange(_WEIGHT_SLICES),
                np.full(_WEIGHT_SLICES, num_words),
                deltas,
            ]
            yield pa.record_batch(columns, ["slice", "seen", "change"])

    def average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for slice_id, slice_updates in groupby(rows, itemgetter("slice")):
            num_words, weighted_sum = 0, 0.0
            for row in slice_updates:
                num_words += row["seen"]
                weighted_sum += np.frombuffer(row["change"], np.float32) * np.float64(
                    row["seen"]
                )
            mean = (weighted_sum / num_words).astype(np.float32).tobytes()
            yield pa.record_batch(
                {"slice": [slice_id], "seen": [num_words], "change": [mean]}
            )

    schema = "slice long, seen long, change binary"
    task_group = floor(spark_partition_id() / _TASKS_PER_GROUP)
    updates = texts.mapInArrow(train_partition, schema).withColumn("team", task_group)
    for keys in (["slice", "team"], ["slice"]):
        sorted_updates = updates.repartition(*keys).sortWithinPartitions("slice")
        updates = sorted_updates.mapInArrow(average_updates, schema)
    mean_update = np.zeros_like(shortlist.weights)
    for row in updates.collect():
        mean_update[slices[row["slice"]]] = np.frombuffer(row["change"], np.float32)
    broadcast_model.unpersist()
    return mean_update
