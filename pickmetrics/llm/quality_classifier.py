"""Score document quality with a conditional random field (CRF) that labels lines good or bad."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from pickmetrics.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    sum_lists,
)
from pickmetrics.llm.crf import LineChains, LineCRF, fit_crf
from pickmetrics.llm.frames import with_struct_fields
from pickmetrics.llm.line_features import FEATURES, extract_line_features
from pickmetrics.llm.text import make_text_udf

THRESHOLD = 0.7
MAX_DOCUMENTS = 8_000
MAX_LINES = 250


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_lines: int = MAX_LINES,
) -> LineCRF:
    """Fit the CRF to ``labels``, which has ``doc_id`` and ``quality`` (0 or 1) columns.

    Training uses a bounded sample: the ``max_documents`` labels with the lowest ID hashes, minus
    documents longer than ``max_lines`` lines. Only line features are collected to the driver, at
    13 bytes per line. Rows with a null ID or an invalid label are ignored, and an ID with both
    labels is treated as bad. With no labels, the model accepts every non-blank text.

    Lines inherit their document's label. Documents are concatenated in pairs so that the CRF also
    learns transitions between good and bad lines.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = broadcast(deduped_labels.orderBy(*sort_keys).limit(max_documents))

    def encode_features(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        return to_binary_array(lines.bins.ravel(), lines.offsets * len(FEATURES))

    bins = make_text_udf(encode_features, "binary")("text").alias("bins")
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = labelled_docs.select("doc_id", "quality", bins)
    eligible_examples = examples.filter(length("bins") <= max_lines * len(FEATURES))
    sample = eligible_examples.orderBy(*sort_keys, "bins").take(max_documents)

    data, offsets = flatten_bytes(
        pa.array([row["bins"] for row in sample], pa.binary())
    )
    offsets = offsets // len(FEATURES)
    line_labels = np.repeat(
        np.array([row["quality"] for row in sample], int), np.diff(offsets)
    )
    pair_offsets = np.append(offsets[:-1:2], offsets[-1])
    return fit_crf(
        LineChains(data.reshape(-1, len(FEATURES)), pair_offsets), line_labels
    )


def score_quality(
    docs: DataFrame, model: LineCRF, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``line_scores`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    ``line_scores`` holds the marginal probability that each non-blank line is good, and ``score``
    is their mean weighted by line length. Null or blank text scores 0.
    """

    def predict_quality(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        line_scores, _ = model.marginals(LineChains(lines.bins, lines.offsets))
        total_length = np.maximum(sum_lists(lines.lengths, lines.offsets), 1)
        score = np.minimum(
            sum_lists(line_scores * lines.lengths, lines.offsets, np.float64)
            / total_length,
            1,
        )
        return pa.StructArray.from_arrays(
            [score, to_list_array(line_scores, lines.offsets)], field_names
        )

    field_names = ["score", "line_scores"]
    scores = make_text_udf(predict_quality, "score double, line_scores array<double>")(
        "text"
    )
    scored = with_struct_fields(docs, scores, field_names)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
