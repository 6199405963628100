"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from pickmetrics.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    prose,
    with_colliding_columns,
    words,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        tokens[i : i + 3] for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text) rows and a mapping from each text to its group's minimum doc_id."""
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "ÜNÏ ÇÖDÉ 漢字 😀 İ ß",
        *(prose(seed, 100) for seed in range(20)),
    ]
    edited_words = prose(99, 400).split()
    for step in range(40):
        edited_words[9 * step] = "edit"
        texts.append(" ".join(edited_words))
    rows = [*enumerate(texts[::-1], -5), *[(500, "a repeated row")] * 30]
    rows += [(None, "without any id"), (None, "one"), (3, "a second text under one id")]

    fingerprints = {text: reference_fingerprint(text) for _, text in rows}
    groups = reference_components(
        fingerprints.values(), find_close_pairs(fingerprints.values(), 3)
    )
    doc_fingerprints = [
        (doc_id, fingerprints[text]) for doc_id, text in rows if doc_id is not None
    ]
    return rows, {
        text: min(
            (doc_id for doc_id, other_fp in doc_fingerprints if other_fp in groups[fp]),
            default=None,
        )
        for text, fp in fingerprints.items()
    }


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(3, 512), (3, 7), (1, 7), (6, 50), (7, 100)]
)
def test_connected_components_match_pairwise_comparison(
    spark, configure, distance, tile_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(distance)
    fingerprints = [0, -1]
    for _ in range(500):
        base_fp = (
            rng.choice(fingerprints) if rng.random() < 0.97 else rng.getrandbits(64)
        )
        bits_to_flip = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            ((base_fp ^ sum(1 << bit for bit in bits_to_flip)) + 2**63 & ALL_BITS)
            - 2**63
        )
    fingerprints = sorted(set(fingerprints))

    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    edges = link_fingerprints(fingerprints_df, distance, tile_size).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_groups_match_brute_force(spark, corpus):
    rows, group_id_by_text = corpus
    ids, texts = zip(*rows)
    groups = near_duplicate_groups(
        with_colliding_columns(make_documents(spark, texts, ids), "fingerprint")
    )
    actual = [
        (doc_id, fp & ALL_BITS, group_id) for doc_id, fp, group_id in groups.collect()
    ]
    expected = [
        (doc_id, reference_fingerprint(text), group_id_by_text[text])
        for doc_id, text in rows
    ]
    assert Counter(actual) == Counter(expected)
    assert len(set(group_id_by_text.values())) < len({fp for _, fp, _ in expected}) - 10


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    rows, group_id_by_text = corpus
    ids, texts = zip(*rows)
    deduplicated = drop_near_duplicates(
        with_colliding_columns(make_documents(spark, texts, ids))
    ).collect()
    expected = {
        (doc_id, text) for doc_id, text in rows if doc_id == group_id_by_text[text]
    }
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(expected)
    assert_colliding_columns_preserved(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
