"""Test the line CRF against brute-force enumeration, and the classifier on unseen documents."""

from itertools import pairwise, product
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from pickmetrics.llm.crf import LineChains, LineCRF
from pickmetrics.llm.line_features import BINS, FEATURES, extract_line_features
from pickmetrics.llm.quality_classifier import score_quality, train_classifier
from pickmetrics.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_colliding_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed, count):
    """Generate deliberately corrupted, low-quality text."""
    return prose(seed, count).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def field(spark):
    texts = [(prose if n % 3 else junk)(n, 150) for n in range(150)] + list(
        EDGE_CASE_TEXTS
    )
    labels = [(n, int(n % 3 > 0)) for n in range(len(texts))] + [
        (1, 1),
        (None, 0),
        (2, None),
        (999, 0),
    ]
    return train_classifier(
        make_documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 5, 5, 6, 9])
    bins = rng.integers(BINS, size=(9, len(FEATURES)))
    crf = LineCRF(
        rng.normal(-0.05, 0.3, (3, len(FEATURES), BINS + 1)), rng.normal(size=(2, 2))
    )
    emission_scores = crf.evidence(LineChains(bins, offsets))

    positive_probs = np.zeros(9)
    transition_counts = np.zeros((2, 2))
    for start, end in pairwise(offsets):
        paths = list(product((0, 1), repeat=end - start))
        transition_scores = [
            sum(crf.transitions[edge] for edge in pairwise(path)) for path in paths
        ]
        potentials = np.exp(
            np.array(paths) @ emission_scores[start:end] + transition_scores
        )
        for path, prob in zip(paths, potentials / potentials.sum()):
            positive_probs[start:end] += prob * np.array(path)
            for edge in pairwise(path):
                transition_counts[edge] += prob
    actual = crf.marginals(LineChains(bins, offsets))
    assert actual == (pytest.approx(positive_probs), pytest.approx(transition_counts))


def test_features_are_independent_of_other_texts_in_batch():
    texts = pa.array(
        [*EDGE_CASE_TEXTS, prose(1, 200), prose(1, 200), "a\n\n b\r\n", junk(2, 90)]
    )
    unbatched = [extract_line_features(texts[i : i + 1]) for i in range(len(texts))]
    assert (
        extract_line_features(texts).bins
        == np.concatenate([lines.bins for lines in unbatched])
    ).all()
    assert unbatched[-2].lengths.tolist() == [1, 1]


def test_classifies_lines_and_weights_scores_by_length(spark, field):
    lines = [
        generate(500 + n, 40).replace("\n", " ")
        for n, generate in enumerate([prose] * 3 + [junk] * 3)
    ]
    mixed, good, bad = collect_sorted_by_id(
        score_quality(make_documents(spark, ["\n".join(lines), *lines[2:4]]), field)
    )
    assert [round(score) for score in mixed.line_scores] == [1, 1, 1, 0, 0, 0]
    assert mixed.score == pytest.approx(
        np.average(mixed.line_scores, weights=list(map(len, lines)))
    )
    assert (mixed.predicted, good.predicted, bad.predicted) == (0, 1, 0)


def test_scores_edge_case_rows(spark, field):
    texts = [*EDGE_CASE_TEXTS, "line\n" * 5_000, "same", "same"]
    docs = make_documents(spark, texts, [*range(len(texts) - 2), None, None])
    rows = collect_sorted_by_id(
        score_quality(with_colliding_columns(docs, "score", "predicted"), field)
    )
    assert [(row.score, row.line_scores) for row in rows[:3]] == [(0, [])] * 3
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert rows[-1] == rows[-2]
    assert_colliding_columns_preserved(rows)
    assert score_quality(docs.limit(0), field).collect() == []


def test_classifier_without_labels_accepts_all_documents(spark):
    docs = make_documents(spark, [prose(1, 80), junk(2, 80)])
    untrained_crf = train_classifier(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert [row.predicted for row in score_quality(docs, untrained_crf).collect()] == [
        1,
        1,
    ]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = read_table(spark, sample_dir, "labels")
    scores = quality_scores(spark, sample_dir)
    held_out = scores.filter("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        assert (
            mean(row.predicted == label for row in held_out if row.quality == label)
            > 0.9
        )

    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_by_id(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_by_id(scores)
