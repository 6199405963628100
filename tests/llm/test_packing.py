"""Test token IDs against a reference tokenizer, packing against known optima, and round trips."""

import math
from collections import Counter
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pickmetrics.llm.cutting_stock import (
    knapsack_values,
    plan_sequences,
    solve_lp_relaxation,
)
from pickmetrics.llm.packing import assemble_sequences, pack_pieces
from pickmetrics.llm.queries import TOKENIZER
from pickmetrics.llm.tokens import (
    ID_TYPE,
    CachingEncoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    prose,
    with_colliding_columns,
)

FRAGMENTS = [
    *"ab Z9 \n\t\r.,'!_`@é漢😀\u00a0\u2003\u3000\x85\x1c\x00",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def reference_tokenizer(name=TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    reference_encode = reference_tokenizer(name)
    encoder = CachingEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), memo_size=50
    )

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
            map(reference_encode, texts)
        )

    assert_ids_match()


def test_knapsack_matches_brute_force():
    lengths = np.array([3, 5, 7, 11])
    prices = np.array([0.2, 0.5, 0.65, 1.2])
    choices = [
        list(c) for n in range(7) for c in combinations_with_replacement(range(4), n)
    ]
    expected = [
        max(prices[c].sum() for c in choices if lengths[c].sum() <= capacity)
        for capacity in range(20)
    ]
    assert knapsack_values(lengths, prices, 19) == pytest.approx(expected)


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**10), max_size=25
    )
)
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for pattern, count in plan_sequences(histogram, 60).items():
        assert sum(pattern) <= 60
        for length in pattern:
            assigned_counts[length] += count
    assert assigned_counts == histogram


def test_lp_finds_optimum_where_first_fit_decreasing_is_suboptimal():
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    lp_solution = solve_lp_relaxation(histogram, 100)
    assert sum(amount for _, amount in lp_solution) == pytest.approx(9_000, rel=0.002)
    assert plan_sequences(histogram, 100).total() == 9_000


def test_packs_typical_lengths_with_negligible_waste():
    lengths = np.random.default_rng(1).lognormal(4.3, 1, 50_000).astype(int) % 256 + 1
    plan = plan_sequences(Counter(lengths.tolist()), 256)
    assert plan.total() <= math.ceil(1.0005 * lengths.sum() / 256)


def test_documents_round_trip_through_packed_sequences(spark, many_partitions):
    reference_encode = reference_tokenizer()
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, n) for n in range(80)),
        *(" a" * n for n in (62, 63, 64, 127, 128)),
    ]
    texts += ["same"] * 40
    doc_ids = [*range(len(texts) - 40), *[500] * 38, None, None]
    docs = with_colliding_columns(
        make_documents(spark, texts, doc_ids), "length", "offset"
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path(TOKENIZER), max_tokens=64),
        capacity=64,
    )

    expected = Counter()
    for doc_id, text in zip(doc_ids, texts):
        doc_tokens = [*reference_encode(text), 0]
        ends = range(len(doc_tokens), 0, -64)[::-1]
        expected.update(
            (doc_id, n, *doc_tokens[max(end - 64, 0) : end])
            for n, end in enumerate(ends)
        )

    actual = Counter()
    sequences = assemble_sequences(packed_df).collect()
    for sequence in sequences:
        tokens = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        cursor = 0
        for offset, length, doc_id, piece in sequence.pieces:
            assert offset == cursor
            cursor += length
            actual[doc_id, piece, *tokens[offset:cursor]] += 1
        assert cursor == len(tokens) <= 64
    assert actual == expected
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert_colliding_columns_preserved(packed_df.collect())


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    empty_pieces_df = tokenize_into_pieces(
        make_documents(spark, []), resolve_tokenizer_path(TOKENIZER)
    )
    assert pack_pieces(empty_pieces_df).collect() == []
    for length in (None, 65):
        with pytest.raises(ValueError, match="1 to 64"):
            pack_pieces(
                spark.createDataFrame(
                    [(1, 0, length)], "doc_id int, piece int, length int"
                ),
                64,
            )
