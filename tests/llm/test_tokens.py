"""Test token counts and sequence packing against encoding each text individually."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorgrid.llm import queries
from sensorgrid.llm.bin_patterns import best_fit_decreasing, reduce_by_dominance
from sensorgrid.llm.packing import assemble_sequences, pack_documents
from sensorgrid.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from sensorgrid.llm.tokenization import DEFAULT_TOKENIZER
from sensorgrid.runtime import materialize
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.support import collect_rows

CAPACITY = 20
SIZES = st.lists(st.integers(1, CAPACITY), max_size=9)
SPECIAL_TOKEN_TEXTS = [
    "a <|endoftext|> b",
    "<|endoftext|>",
    "a  <|endoftext|>\n\n<|endoftext|>'s <|endoftext",
]
ROWS = (
    [(i, generate_text(i, i % 37)) for i in range(150)]
    + [(500, "a" + " a" * 62)]
    + make_edge_case_rows()
)
ROWS += enumerate(SPECIAL_TOKEN_TEXTS, 600)


@pytest.fixture(scope="module")
def encoded():
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text in ROWS
    ]


@cache
def brute_force_min_bins(sizes, rooms=()):
    """Return the minimum bin count by exhaustive search. `rooms` holds each open bin's free capacity."""
    if not sizes:
        return len(rooms)
    size, remaining = sizes[0], sizes[1:]
    next_states = [(*rooms, CAPACITY - size)]
    next_states += [
        (*rooms[:i], free_capacity - size, *rooms[i + 1 :])
        for i, free_capacity in enumerate(rooms)
    ]
    return min(
        brute_force_min_bins(remaining, tuple(sorted(state)))
        for state in next_states
        if min(state) >= 0
    )


def count_packed_items(plan):
    return Counter(size for pattern in plan.elements() for size in pattern)


@given(SIZES)
@settings(max_examples=500, deadline=None)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_bins, remaining = reduce_by_dominance(Counter(sizes), CAPACITY)
    assert count_packed_items(fixed_bins) + remaining == Counter(sizes)
    assert all(sum(pattern) <= CAPACITY for pattern in fixed_bins)
    assert fixed_bins.total() + brute_force_min_bins(
        tuple(remaining.elements())
    ) == brute_force_min_bins(tuple(sizes))


@given(st.lists(st.integers(1, CAPACITY), max_size=60))
@settings(deadline=None)
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    plan = best_fit_decreasing(Counter(sizes), CAPACITY)
    assert count_packed_items(plan) == Counter(sizes)
    assert sorted(map(sum, plan.elements())) == sorted(loads)


def test_dominance_reduction_packs_pairs_and_triples_regardless_of_item_count():
    large_count = 10**12
    fixed_bins, remaining = reduce_by_dominance(
        {100: large_count, 70: large_count, 30: large_count, 50: 1, 26: 1, 24: 1}, 100
    )
    assert (
        fixed_bins == {(100,): large_count, (70, 30): large_count, (50, 26, 24): 1}
        and not remaining
    )


def test_packed_sequences_round_trip_every_document(either_spark, encoded, reported):
    pieces_df = materialize(
        pack_documents(create_documents_df(either_spark, ROWS), capacity=64)
    )
    sequences = {row[0]: row[1] for row in collect_rows(assemble_sequences(pieces_df))}
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) == reported("packing")["sequences"]
    assert len(sequences) <= reported("packing")["lower_bound"] + 3

    actual, end_offsets = Counter(), defaultdict(int)
    for doc_id, piece, start, length, crc, sequence, offset, ids in sorted(
        collect_rows(pieces_df), key=lambda row: row[5:7]
    ):
        assert (
            offset == end_offsets[sequence]
            and sequences[sequence][offset : offset + length] == ids
        )
        assert crc == zlib.crc32(np.array(ids, "<u4"))
        end_offsets[sequence] += length
        actual[doc_id, piece, start, tuple(ids)] += 1
    expected = Counter()
    for (doc_id, _), ids in zip(ROWS, encoded):
        ids = [*ids, 2]
        boundaries = [0, *range(len(ids), 0, -64)[::-1]]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected[doc_id, piece, start, tuple(ids[start:end])] += 1
    assert actual == expected


def test_histogram_quantiles_and_truncated_totals_match_numpy(spark, encoded):
    lengths = np.array(list(map(len, encoded)))
    histogram_df = materialize(length_histogram(create_documents_df(spark, ROWS)))
    assert sorted(collect_rows(histogram_df)) == [
        (
            *(length, (lengths == length).sum(), (lengths >= length).sum()),
            *(lengths[lengths >= length].sum(), len(lengths), lengths.sum()),
            *(
                pytest.approx((lengths <= length).mean()),
                np.minimum(lengths, length).sum(),
            ),
        )
        for length in np.unique(lengths)
    ]
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    limits = [0, 1, 50, 1024, 10**9]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert collect_rows(length_quantiles(histogram_df, probabilities)) == list(
        zip(probabilities, quantiles)
    )
    assert collect_rows(truncated_totals(histogram_df, limits)) == [
        (
            limit,
            (lengths > limit).sum(),
            retained_tokens,
            lengths.sum() - retained_tokens,
        )
        for limit in limits
        for retained_tokens in [np.minimum(lengths, limit).sum()]
    ]


def test_empty_input_returns_no_lengths_or_pieces(spark):
    histogram_df = length_histogram(create_documents_df(spark, []))
    assert (
        collect_rows(histogram_df)
        == collect_rows(pack_documents(create_documents_df(spark, [])))
        == []
    )
    assert collect_rows(length_quantiles(histogram_df, [0.5])) == [(0.5, None)]
    assert collect_rows(truncated_totals(histogram_df, [8])) == [(8, 0, 0, 0)]


def test_queries_encode_special_token_literals_as_special_tokens(
    spark, encoded, tmp_path
):
    create_documents_df(spark, ROWS[-3:]).write.parquet(f"{tmp_path}/documents.parquet")
    histogram_df = queries.token_length_histogram(spark, str(tmp_path)).select(
        "length", "n_docs"
    )
    assert dict(collect_rows(histogram_df)) == Counter(map(len, encoded[-3:]))
    pieces_df = queries.packed_pieces(spark, str(tmp_path)).orderBy("doc_id")
    expected = [
        (len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4"))) for ids in encoded[-3:]
    ]
    assert (
        collect_rows(pieces_df.select("length", "ids_crc32")) == expected
        and expected[0][0] == 5
    )
