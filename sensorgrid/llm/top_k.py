"""Exact top-k maximum inner product search over integer vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from sensorgrid.functions.numbers import is_finite
from sensorgrid.llm.sorted_lists import SortedLists
from sensorgrid.llm.steps import quoted_col
from sensorgrid.runtime import get_shuffle_partitions

BLOCK_ROWS = 8192

_PAIRS_AT_ONCE = 2**19
# Dtypes used for scoring, each paired with the bound below which it represents scores exactly.
_EXACT_TYPES = (
    (np.float32, 2**24),
    (np.float64, 2**53),
    (np.int64, 2**62),
    (object, math.inf),
)


def quantise_embeddings(
    embeddings: DataFrame,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return `vec_id` and `vector`, with each component x quantised to floor(scale * x).

    Rows are dropped only if the ID or vector is null, or the vector contains null, NaN or infinity.
    A component that overflows a long raises an error. Other columns are ignored.
    """

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return when(in_range, floor(scaled)).otherwise(
            raise_error("a component overflows")
        )

    is_valid = quoted_col(id_col).isNotNull() & forall(
        quoted_col(vector_col), is_finite
    )
    return embeddings.where(is_valid).select(
        quoted_col(id_col).cast("bigint").alias("vec_id"),
        transform(quoted_col(vector_col), quantise_component).alias("vector"),
    )


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs use the output schema of `quantise_embeddings`, and both may be large. They are
    hash-partitioned into blocks of about `block_rows` rows. Each pair of blocks is searched using
    `SortedLists`, and only the local top-k results are merged.

    Candidates with the query's ID are excluded, and ties are broken by ascending ID. Shorter
    vectors are zero-padded. Duplicate candidates each take a rank, identical queries are
    deduplicated, and different queries that share an ID are ranked separately. If there are fewer
    than `k` candidates, all are returned; if there are none, the query produces no rows. Scores are
    exact at any magnitude, and only a top-k score that overflows a long raises an error. Other
    columns are ignored.
    """
    queries = queries.select("vec_id", "vector").distinct()
    n_query_blocks, n_candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )
    n_partitions = get_shuffle_partitions(queries.sparkSession)

    def hash_to_block(n: int) -> Column:
        return pmod(F.hash("vec_id", "vector"), lit(n))

    def explode_blocks(n: int) -> Column:
        return explode(sequence(lit(0), lit(n - 1)))

    def group_by_tile(df: DataFrame, query_block: Column, candidate_block: Column):
        tiled_df = df.select(
            "*", query_block.alias("query_block"), candidate_block.alias("block")
        )
        return tiled_df.repartition(n_partitions, "query_block", "block").groupBy(
            "query_block", "block"
        )

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_candidates, k)

    n_copies = least(count("*"), lit(k)).alias("copies")
    distinct_candidates = candidates.groupBy("vec_id", "vector").agg(n_copies)
    keyed_queries = queries.withColumn("variant", xxhash64("vector"))
    local_top_k_df = (
        group_by_tile(
            keyed_queries,
            hash_to_block(n_query_blocks),
            explode_blocks(n_candidate_blocks),
        )
        .cogroup(
            group_by_tile(
                distinct_candidates,
                explode_blocks(n_query_blocks),
                hash_to_block(n_candidate_blocks),
            )
        )
        .applyInArrow(
            search, "query_id bigint, variant bigint, vec_id bigint, score bigint"
        )
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        desc("score"), "vec_id"
    )
    ranked_df = local_top_k_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.where(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        row_indices = np.repeat(
            np.arange(candidates.num_rows), candidates["copies"].to_numpy()
        )
        query_matrix, candidate_matrix = _to_exact_matrices(
            queries["vector"], candidates["vector"]
        )
        index = SortedLists(
            candidates["vec_id"].to_numpy()[row_indices], candidate_matrix[row_indices]
        )
        query_ids = queries["vec_id"].to_numpy()
        batch_size = max(1, _PAIRS_AT_ONCE // len(row_indices))
        for start in range(0, len(query_ids), batch_size):
            batch = slice(start, start + batch_size)
            query_indices, ids, scores = index.top(
                query_ids[batch], query_matrix[batch], k
            )
            results.append(np.stack([query_indices + start, ids, scores]))
    query_indices, ids, scores = np.concatenate(results, axis=1)
    query_keys = queries.select(["vec_id", "variant"]).take(query_indices).columns
    return pa.table(
        [*query_keys, ids, scores], names=["query_id", "variant", "vec_id", "score"]
    )


def _to_exact_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> list[np.ndarray]:
    """Zero-pad both inputs to equal-width matrices of the fastest dtype with exact score bounds."""
    vectors = pa.concat_arrays([*queries.chunks, *candidates.cast(queries.type).chunks])
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    magnitudes = np.abs(matrix.astype(float))
    bound = max(magnitudes[: len(queries)].sum(axis=1).max(), 1) * max(
        magnitudes[len(queries) :].max(), 1
    )
    dtype = next(dtype for dtype, limit in _EXACT_TYPES if bound < limit)
    return np.split(matrix.astype(dtype), [len(queries)])
