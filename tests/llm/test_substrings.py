"""Test substring deduplication against brute-force n-gram counts."""

from collections import Counter

import pytest

from pickmetrics.llm.substrings import longest_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_colliding_columns,
    words,
)


def numbered(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


def reference_deduplicate(texts, window):
    def extract_ngrams(text):
        tokens = words(text)
        return [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]

    ngram_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    deduplicated = {}
    for text in texts:
        starts = [
            i for i, ngram in enumerate(extract_ngrams(text)) if ngram_counts[ngram] > 1
        ]
        repeated_positions = {
            start + offset for start in starts for offset in range(window)
        }
        deduplicated[text] = [
            word for i, word in enumerate(words(text)) if i not in repeated_positions
        ]
    return deduplicated


@pytest.mark.parametrize(
    ("window", "first_length", "max_fan_out"),
    [(35, 9, 1_000), (7, 1, 1_000), (4, 9, 1_000), (35, 9, 2)],
)
def test_remove_repeats_matches_brute_force(
    spark, many_partitions, window, first_length, max_fan_out
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 200, vocabulary=4).lower() for seed in range(12)),
    ]
    for seed, size in enumerate([window - 1, window, window + 1, 3 * window]):
        shared = numbered(1_000 * seed, size)
        texts += [
            f"{prose(seed, 30)} {shared}",
            shared.replace(" ", "\n \t") + f" end{seed}",
        ]
    repeated = numbered(9_000, window)
    texts += [
        f"{repeated} between {repeated} {repeated}",
        *[numbered(20_000, 50)] * 2,
        *[prose(7, 60)] * 2,
    ]
    ids = [*range(len(texts) - 4), None, None, 3, 3]

    docs = with_colliding_columns(
        make_documents(spark, texts, ids), "removed_spans", "kept_text"
    )
    rows = remove_repeats(docs, window, first_length, 4_000, max_fan_out).collect()
    expected = reference_deduplicate(texts, window)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(zip(ids, texts))
    for row in rows:
        assert words(row.kept_text) == expected[row.text]
        assert (
            row.n_words
            == len(words(row.text))
            == row.n_removed + len(expected[row.text])
        )
        assert row.n_removed == sum(end - start for start, end in row.removed_spans)
        assert row.n_removed or row.kept_text == row.text
    assert_colliding_columns_preserved(rows)


def test_respects_document_boundaries_and_preserves_surrounding_whitespace(spark):
    texts = ["a b c", "d e f", "a b c d e f", "x\n\ny p q r s\tz  z", "p q r s"]
    cleaned = collect_sorted_by_id(
        remove_repeats(
            make_documents(spark, texts).coalesce(1), window=4, first_length=2
        )
    )
    assert [row.kept_text for row in cleaned] == [*texts[:3], "x\n\ny z  z", ""]


def test_window_length_doubles_until_no_repeats_remain(spark):
    texts = [
        numbered(0, 40),
        numbered(8, 50),
        numbered(100, 9),
        numbered(101, 20),
        "alone",
        None,
    ]
    actual = collect_sorted_by_id(
        longest_repeats(make_documents(spark, texts), first_length=8)
    )
    assert [row.repeat_length for row in actual] == [32, 32, 8, 8, 0, 0]


@pytest.mark.parametrize("texts", [[], [None], [numbered(0, 80)]])
def test_corpus_without_repeats_is_unchanged(spark, texts):
    assert [
        row.kept_text for row in remove_repeats(make_documents(spark, texts)).collect()
    ] == texts
