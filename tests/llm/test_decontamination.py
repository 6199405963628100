"""Test block-max WAND against brute force, and leak detection on synthetic benchmark items."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from pickmetrics.llm.decontamination import LeakSearchConfig, find_leaks, split_items
from pickmetrics.llm.wand import BlockMaxIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_colliding_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_postings", [1, 3, 64])
@pytest.mark.parametrize("threshold", [1, 150, 400, 10_000])
def test_wand_matches_brute_force_threshold_search(block_postings, threshold):
    rng = np.random.default_rng(threshold)
    has_posting = rng.random((60, 200)) < rng.random((60, 1)) ** 3
    has_posting[np.arange(60), np.arange(60)] = True
    weights = has_posting * rng.integers(1, 100, has_posting.shape)
    query_terms = rng.random((80, 60)) < rng.random((80, 1)) / 2

    index = BlockMaxIndex(*np.nonzero(weights), weights[weights > 0], block_postings)
    hits = index.search(
        *(np.tile(column, 2) for column in np.nonzero(query_terms)), threshold
    )
    scores = query_terms @ weights
    expected = [
        [*pair, scores[tuple(pair)]]
        for pair in np.argwhere(scores >= threshold).tolist()
    ]
    assert sorted(hits.tolist()) == expected


@pytest.mark.parametrize("max_index_terms", [2_000_000, 400])
def test_finds_injected_items_at_any_offset_without_false_positives(
    spark, max_index_terms
):
    items = [(n, prose(100 + n, 12 + 2 * n), prose(200 + n, 8)) for n in range(20)]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    cases = [
        (f"{prose(n, 17 * n)} {item_texts[n]} {prose(-n, 300 - 15 * n)}", [n])
        for n in range(20)
    ]
    edited_words = item_texts[9].split()
    edited_words[7] = "other"
    cases += [
        ("“" + item_texts[3].upper().replace(" ", " —\n") + "”", [3]),
        (" ".join(edited_words), [9]),
        (
            f"{item_texts[5]} {prose(50, 30_000)} {item_texts[2]} {item_texts[5]}",
            [2, 5],
        ),
        ("so: only a question here", [21]),
        (items[19][1], []),
        (" ".join(sorted(item_texts[8].split())), []),
        *((text, []) for text in (*EDGE_CASE_TEXTS, prose(51, 5_000))),
    ]
    items += [items[0], (20, None, "..."), (21, "Only a question here?", None)]
    docs = with_colliding_columns(
        make_documents(spark, [text for text, _ in cases]), "leaks", "contaminated"
    )

    config = LeakSearchConfig(max_index_terms=max_index_terms)
    rows = collect_sorted_by_id(
        find_leaks(docs.union(docs), spark.createDataFrame(items, ITEM_SCHEMA), config)
    )
    assert rows[::2] == rows[1::2]
    assert [[leak.item_id for leak in row.leaks] for row in rows[::2]] == [
        ids for _, ids in cases
    ]
    assert all(row.contaminated == bool(row.leaks) for row in rows)
    assert_colliding_columns_preserved(rows)


def test_scores_match_reference_bm25(spark):
    texts = [prose(seed, 10 + seed, vocabulary=60) for seed in range(12)]
    items = spark.createDataFrame(
        [(n, text, None) for n, text in enumerate(texts)], ITEM_SCHEMA
    )
    query = prose(99, 30, vocabulary=60)
    (row,) = find_leaks(
        make_documents(spark, [query]), items, LeakSearchConfig(0.3, min_overlap=0)
    ).collect()

    query_terms, *bags = (
        Counter(re.findall("[a-z]+", text.lower())) for text in (query, *texts)
    )
    mean_length = sum(bag.total() for bag in bags) / len(bags)
    expected = {}
    for item_id, bag in enumerate(bags):
        weights = {}
        for term, term_freq in bag.items():
            doc_freq = sum(term in other_bag for other_bag in bags)
            idf = math.log(1 + (len(bags) - doc_freq + 0.5) / (doc_freq + 0.5))
            weights[term] = (
                idf
                * term_freq
                / (term_freq + 1.2 * (0.25 + 0.75 * bag.total() / mean_length))
            )
        score = sum(weights.get(term, 0) for term in query_terms) / sum(
            weights.values()
        )
        if score >= 0.3:
            expected[item_id] = score
    assert 0 < len(expected) < len(texts)
    assert {leak.item_id: leak.score for leak in row.leaks} == pytest.approx(
        expected, abs=1e-5
    )


def test_splits_items_into_question_and_answer(spark):
    texts = ["Why? Why not? Just so", "a b c d e f", "Who?", "one", None]
    parts = (
        split_items(spark.createDataFrame(zip(texts), "text string"))
        .drop("text")
        .collect()
    )
    assert parts == [
        ("Why? Why not?", "Just so"),
        ("a b c d", "e f"),
        ("Who?", ""),
        ("one", ""),
        ("", ""),
    ]


def test_empty_tables(spark):
    docs = make_documents(spark, ["a b"])
    items = spark.createDataFrame([(None, "a", "b")], ITEM_SCHEMA)
    assert [row.contaminated for row in find_leaks(docs, items.limit(0)).collect()] == [
        False
    ]
    assert find_leaks(docs.limit(0), items).collect() == []
