"""Test the window network's probabilities and gradients, and scoring of unseen documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from pickmetrics.llm.language_model import score_fluency, train_model
from pickmetrics.llm.window_network import PADDING_ID, WindowNetwork, initialize_weights
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_colliding_columns,
    words,
)

NUM_WORDS = 1_500


def generate_phrases(seed, count=100):
    """Generate text from fixed three-word phrases in which each word determines its neighbours."""
    rng = random.Random(seed)
    return " ".join(f"a{n} b{n} c{n}" for n in rng.choices(range(25), k=count))


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.3, len(initialize_weights())).astype(np.float32)
    return WindowNetwork(weights, rng.integers(1, 50, NUM_WORDS).astype(float))


def test_word_probabilities_sum_to_one_and_depend_on_left_and_right_context(network):
    def predict_probs(*context):
        windows = np.array(
            [[*context[:2], word, *context[2:]] for word in range(NUM_WORDS)]
        )
        return np.exp(
            network.log_chances(windows.ravel(), np.arange(NUM_WORDS) * 5 + 2)
        )

    baseline = predict_probs(PADDING_ID, 1, 2, 3)
    assert baseline.sum() == pytest.approx(1, abs=1e-5)
    for context in (
        [4, 1, 2, 3],
        [PADDING_ID, 4, 2, 3],
        [PADDING_ID, 1, 4, 3],
        [PADDING_ID, 1, 2, 4],
    ):
        assert not np.allclose(predict_probs(*context), baseline, rtol=0.01)


def test_gradients_match_finite_differences(network):
    window = np.array([0, 1, 1_234, 2, 3])
    target_index = np.array([2])
    input_grads, *layer_grads = network.gradients(
        np.array([[0, 1, 2, 3]]), window[target_index]
    )
    flat_layer_grads = np.concatenate([gradient.ravel() for gradient in layer_grads])
    weight_indices = [*range(input_grads.size), *range(-len(flat_layer_grads), 0)]
    for i, gradient in list(
        zip(weight_indices, [*input_grads.ravel(), *flat_layer_grads])
    )[::7]:
        losses = []
        for step in (0.01, -0.02, 0.01):
            network.weights[i] += step
            losses.append(-network.log_chances(window, target_index)[0])
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(gradient, abs=2e-3)


def test_perplexity_is_low_for_unseen_text_and_high_for_shuffled_text(spark):
    corpus = [generate_phrases(seed) for seed in range(1_500)]
    model = train_model(make_documents(spark, corpus))
    word_counts = Counter(word.encode() for text in corpus for word in text.split())
    shortlist = model.shortlist
    assert (
        dict(zip(shortlist.vocabulary.to_pylist()[1:], shortlist.counts[1:]))
        == word_counts
    )

    unseen = generate_phrases(-1_000_000)
    shuffled = " ".join(random.Random(0).sample(unseen.split(), 300))
    scored = collect_sorted_by_id(
        score_fluency(make_documents(spark, [unseen, shuffled, "qzx " * 300]), model)
    )
    unseen_ppl, shuffled_ppl, gibberish_ppl = (row.pseudo_perplexity for row in scored)
    assert (
        unseen_ppl
        < len(word_counts) / 10
        < len(word_counts)
        < shuffled_ppl
        < gibberish_ppl
    )


def reference_likelihood(text, shortlist, word_counts):
    word_ids = {
        word.decode(): i for i, word in enumerate(shortlist.vocabulary.to_pylist())
    }
    rare_counts = {
        word: count for word, count in word_counts.items() if word not in word_ids
    }
    inputs = np.array(
        [
            PADDING_ID,
            PADDING_ID,
            *(word_ids.get(word, 0) for word in words(text)),
            PADDING_ID,
            PADDING_ID,
        ]
    )
    network = WindowNetwork(shortlist.weights, shortlist.counts)
    log_likelihood = network.log_chances(inputs, np.arange(2, len(inputs) - 2)).sum()
    for word in words(text):
        if word not in word_ids:
            spelling_prob = math.exp(shortlist.spelling[[*word.encode(), -1]].sum())
            smoothed_count = (
                rare_counts.get(word, 1) - 1 + (len(rare_counts) + 1) * spelling_prob
            )
            log_likelihood += math.log(smoothed_count / (sum(rare_counts.values()) + 1))
    return log_likelihood


def test_scores_words_outside_shortlist_by_frequency(spark, nothing_fits_a_broadcast):
    corpus = [prose(seed, 150) for seed in range(30)] + ["ab" * 60] * 3
    word_counts = Counter(word for text in corpus for word in words(text))
    model = train_model(make_documents(spark, corpus), rounds=[1.0], shortlist_size=20)
    assert (
        model.lexicon.count() == sum(count > 1 for count in word_counts.values()) - 20
    )

    texts = [*corpus, prose(99, 150), "ba" * 60]
    scores = [
        row.log_likelihood
        for row in collect_sorted_by_id(
            score_fluency(make_documents(spark, texts), model)
        )
    ]
    expected = [
        reference_likelihood(text, model.shortlist, word_counts) for text in texts
    ]
    assert scores == pytest.approx(expected, abs=1e-2)


def test_training_and_scoring_handle_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "same text", "same text"]
    docs = with_colliding_columns(
        make_documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, None]),
        "n_tokens",
    )
    rows = collect_sorted_by_id(score_fluency(docs, train_model(docs)))
    assert [row.n_tokens for row in rows] == [len(words(text)) for text in texts]
    assert [(row.log_likelihood, row.pseudo_perplexity) for row in rows[:3]] == [
        (0, None)
    ] * 3
    assert all(
        -math.inf < row.log_likelihood < 0 < row.pseudo_perplexity < math.inf
        for row in rows[3:]
    )
    assert rows[-1].log_likelihood == pytest.approx(rows[-2].log_likelihood)
    assert_colliding_columns_preserved(rows)


def test_model_trained_on_empty_corpus_can_score(spark):
    docs = make_documents(spark, ["some words"])
    model = train_model(docs.limit(0))
    assert score_fluency(docs.limit(0), model).collect() == []
    assert score_fluency(docs, model).first().log_likelihood == pytest.approx(
        -11 * math.log(257)
    )
