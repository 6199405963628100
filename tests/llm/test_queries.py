"""Test the queries on the sample tables against SQL definitions or Python references."""

import math
import zlib
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest

from pickmetrics.definitions import build_sql
from pickmetrics.llm import queries
from pickmetrics.llm.quality_rules import COUNT_COLUMNS
from pickmetrics.llm.tokens import ID_TYPE, SEQUENCE_TOKENS
from tests.comparing import assert_same_rows, run_reference_sql
from tests.llm.test_packing import reference_tokenizer
from tests.llm.test_quality_rules import count_plainly
from tests.llm.test_simhash import (
    find_close_pairs,
    reference_fingerprint,
    reference_components,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.repeated_passages])
def test_query_matches_sql_definition(spark, folder, query):
    expected = run_reference_sql(
        build_sql(query.__name__), folder, ["documents", "pages"]
    )
    assert_same_rows(query(spark, folder), expected)


def test_adding_shard_moves_documents_only_to_new_shard(spark, folder, texts):
    rows = queries.shard_assignments(spark, folder).collect()
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in contents.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {
        queries.SHARDS
    }


def test_benchmark_leaks_match_substring_search(spark, folder, texts):
    items = queries.read_table(spark, folder, "benchmark").collect()
    expected = {
        (doc_id, item.item_id)
        for doc_id, text in texts.items()
        for item in items
        if item.text in text
    }
    rows = queries.benchmark_leaks(spark, folder).collect()
    assert (
        {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
        == expected
        != set()
    )


def test_quality_rules_keep_high_quality_and_drop_most_low_quality_documents(
    spark, sample_dir
):
    verdicts_df = queries.rule_verdicts(spark, sample_dir)
    for name in ("labels", "documents"):
        verdicts_df = verdicts_df.join(
            queries.read_table(spark, sample_dir, name), "doc_id"
        )
    rows = verdicts_df.collect()
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS) == count_plainly(row.text)
        for row in rows
    )
    passed = [row for row in rows if not row.base_failed]
    assert mean(row.kept for row in passed if row.quality == 1) > 0.99
    assert mean(row.kept for row in passed if row.quality == 0) < 0.1


def test_packed_pieces_preserve_token_ids_and_fill_sequences(spark, folder, texts):
    tokenize = reference_tokenizer()
    pieces = queries.packed_pieces(spark, folder).collect()
    token_ids = {
        doc_id: np.array([*tokenize(text), 0], ID_TYPE)
        for doc_id, text in texts.items()
    }
    offsets = defaultdict(int)
    for piece in sorted(pieces):
        assert piece.start == offsets[piece.doc_id]
        offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    min_sequences = math.ceil(sum(offsets.values()) / SEQUENCE_TOKENS)
    assert len({piece.sequence_id for piece in pieces}) <= min_sequences + 1


def test_simhash_groups_match_pairwise_comparison(spark, folder, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_components(
        fingerprints.values(), find_close_pairs(fingerprints.values(), 3)
    )
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                other_id
                for other_id, other_fp in fingerprints.items()
                if other_fp in groups[fp]
            ),
        )
        for doc_id, fp in fingerprints.items()
    ]
    assert sorted(queries.simhash_groups(spark, folder).collect()) == sorted(expected)


def test_every_document_has_finite_log_likelihood(spark, folder, texts):
    rows = queries.fluency_scores(spark, folder).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == {
        doc_id: len(text.split()) for doc_id, text in texts.items()
    }
    assert all(-math.inf < row.log_likelihood < 0 for row in rows)
