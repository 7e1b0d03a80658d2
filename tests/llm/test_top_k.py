"""Test top-k inner product search against brute-force scoring of all pairs."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from sensorgrid.llm.sorted_lists import SortedLists
from sensorgrid.llm.top_k import quantise_embeddings, top_k_inner_products
from sensorgrid.runtime import create_local_df
from tests.support import collect_multiset, collect_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_id, query, candidates, k):
    scored = [
        (-sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in candidates
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, -neg_score)
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
    ]


@pytest.mark.parametrize("n_rows", [1, 5, 6, 40, 3000])
@pytest.mark.parametrize("spread", ["ties", "normal", "heavy tails", "negative"])
def test_sorted_lists_return_top_k_with_exact_scores(n_rows, spread):
    rng = np.random.default_rng(n_rows)
    vectors = {
        "ties": rng.integers(-1, 2, (n_rows, 3)),
        "normal": rng.normal(0, 8, (n_rows, 32)),
        "heavy tails": rng.standard_cauchy((n_rows, 16)).clip(-500, 500),
        "negative": -rng.integers(0, 9, (n_rows, 4)),
    }[spread].astype(int)
    ids = rng.permutation(n_rows)
    queries = np.vstack([vectors[:8], -vectors[:8], 0 * vectors[:1]])
    query_ids = np.resize(ids[:8], len(queries))
    actual = SortedLists(ids, vectors.astype("f4")).top(
        query_ids, queries.astype("f4"), 5
    )
    candidates = list(zip(ids, vectors.tolist()))
    assert list(zip(*actual)) == [
        (query_index, *row[2:])
        for query_index, query in enumerate(queries.tolist())
        for row in brute_force_top_k(query_ids[query_index], query, candidates, 5)
    ]


@pytest.mark.parametrize(
    ("kind", "large"), [("f4", 2**20), ("f8", 2**49), ("i8", 2**58)]
)
def test_pruning_preserves_top_k_decided_by_last_dimension(kind, large):
    deltas = np.random.default_rng(3).permutation(2000)
    vectors = np.column_stack([large - deltas, 2 * deltas]).astype(kind)
    index = SortedLists(np.arange(2000), vectors)
    _, ids, scores = index.top(np.array([-1]), np.ones((1, 2), kind), 3)
    assert deltas[ids].tolist() == (scores - large).tolist() == [1999, 1998, 1997]


@pytest.mark.parametrize("size", [3, 10**5, 10**8])
def test_blockwise_search_matches_brute_force(spark, size):
    rng = np.random.default_rng(1)
    rows = list(enumerate(rng.integers(-size, size, (150, 6)).tolist()))
    rows += [(vec_id, rows[0][1]) for vec_id in range(200, 280)]
    rows += [rows[20]] * 30 + [(40, [1, 2]), (300, []), (320, [0] * 9)]
    vectors_df = create_local_df(spark, rows, VECTOR_SCHEMA)
    queries = {(vec_id, tuple(vector)) for vec_id, vector in rows if vec_id % 20 == 0}
    result_df = top_k_inner_products(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, k=7, block_rows=12
    )
    assert collect_multiset(result_df) == Counter(
        row for query in queries for row in brute_force_top_k(*query, rows, 7)
    )


def test_quantisation_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.01]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
    ]
    rows += [(6, [5e6]), (None, [1.0]), (7, [])]
    embeddings_df = create_local_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    conflicting_df = embeddings_df.selectExpr(
        "*", "1 AS vector", "2 AS score", "3 AS block"
    )
    assert sorted(collect_rows(quantise_embeddings(conflicting_df))) == [
        (1, [32, -1]),
        (6, [320_000_000]),
        (7, []),
    ]


@pytest.mark.parametrize("large", [320_000_000, 2**60 + 1])
def test_large_magnitude_vector_is_scored_exactly(spark, large):
    rows = list(enumerate(np.random.default_rng(2).integers(-4, 5, (300, 6)).tolist()))
    rows.append((400, [large, 1, 0, 0, 0, -1]))
    vectors_df = create_local_df(spark, rows, VECTOR_SCHEMA)
    result_df = top_k_inner_products(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, k=3
    )
    assert collect_multiset(result_df) == Counter(
        row for query in rows[::20] for row in brute_force_top_k(*query, rows, 3)
    )


def test_bigint_overflow_raises(spark):
    large_embedding_df = create_local_df(
        spark, [(1, [1e30])], "vec_id bigint, embedding array<float>"
    )
    pair_df = create_local_df(spark, [(1, [2**32]), (2, [2**31])], VECTOR_SCHEMA)
    for overflow_df in (
        quantise_embeddings(large_embedding_df),
        top_k_inner_products(pair_df, pair_df),
    ):
        with pytest.raises(PySparkException, match="(?i)overflow"):
            overflow_df.collect()


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    single_row_df = create_local_df(spark, [(0, [1])], VECTOR_SCHEMA)
    for queries_df, candidates_df in (
        (single_row_df, single_row_df),
        (single_row_df, single_row_df.limit(0)),
        (single_row_df.limit(0), single_row_df),
    ):
        assert collect_rows(top_k_inner_products(queries_df, candidates_df)) == []
