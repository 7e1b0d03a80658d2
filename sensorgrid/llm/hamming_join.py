"""Exact Hamming-distance self-join of 64-bit fingerprints using deletion variants.

Fingerprints are split into d // 2 + 1 segments, so any two within distance d have a segment that
differs in at most one bit. Those segment values are either equal or become equal when that bit is
masked as a wildcard. Only distinct segment values are indexed by variant, so each variant maps to
at most two values and the equi-join on variants has no hot keys, regardless of the corpus.

Fingerprints that share a segment value, or have either of two joined values, form a candidate
bucket to verify. Large groups of near-duplicates produce oversized buckets. Instead of being
compared pairwise, these are split recursively on the bits outside the segment.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from sensorgrid.llm.steps import slice_by_items, map_slices, stored
from sensorgrid.runtime import get_shuffle_partitions

BUCKET_SIZE = 512

# Approximate worst-case number of edges in one batch of buckets.
_EDGE_BATCH_SIZE = 2**22


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges from `node` to a smaller `parent` that span each near-duplicate component.

    Each `node` is a struct with a unique `simhash`. A bucket emits at most one edge per member, so
    a dense cluster does not produce a quadratic number of edges.
    """
    n_segments = max_distance // 2 + 1
    n_bits = 64
    edge_dfs = []
    members = nodes.select(
        "node", lit(0).alias("bucket"), col("node.simhash").alias("bits")
    )
    while True:
        width = math.ceil(n_bits / n_segments)
        members = stored(
            _bucket_members(_explode_segments(members, n_segments, width), width)
        )
        n_bits, prev_n_bits = width * (n_segments - 1), n_bits
        # Once too few bits remain to split again, only a few fingerprints can share a bucket.
        should_split = (col("size") > bucket_size) & lit(0 < n_bits < prev_n_bits)
        edge_dfs.append(
            _verify_candidates(members.where(~should_split), max_distance, bucket_size)
        )
        members = members.where(should_split)
        if members.isEmpty():
            return stored(reduce(DataFrame.union, edge_dfs).distinct())


def _low_bits(bits: Column, n: int) -> Column:
    return bits if n >= 64 else bits.bitwiseAND((1 << n) - 1)


def _high_bits(bits: Column, n: int) -> Column:
    return lit(0).cast("bigint") if n >= 64 else shiftrightunsigned(bits, n)


def _explode_segments(members: DataFrame, n_segments: int, width: int) -> DataFrame:
    """Explode each bucket member into one row per `segment`, with `value` and remaining `bits`."""
    bits = col("bits")

    def extract_segment(offset: int) -> Column:
        remaining_bits = _low_bits(bits, offset).bitwiseOR(
            shiftleft(_high_bits(bits, offset + width), offset)
        )
        return struct(
            xxhash64("bucket", lit(offset)).alias("segment"),
            _low_bits(_high_bits(bits, offset), width).alias("value"),
            remaining_bits.alias("bits"),
        )

    segments = array(*(extract_segment(i * width) for i in range(n_segments)))
    return members.select("node", inline(segments))


def _bucket_members(segments: DataFrame, width: int) -> DataFrame:
    """Return one row per `node` and `bucket` of `size` > 1, with the node's remaining `bits`."""
    n_partitions = get_shuffle_partitions(segments.sparkSession)
    value_counts = segments.groupBy("segment", "value").agg(count("*").alias("size"))
    value_counts = stored(value_counts.repartition(n_partitions, "value"))
    wildcard = explode(sequence(lit(0), lit(width - 1))).alias("wildcard")
    variants = value_counts.select("*", wildcard).withColumn(
        "variant", expr("value & ~shiftleft(1L, wildcard)")
    )
    join_keys = ["segment", "wildcard", "variant"]
    is_bit_set = col("variant") != col("value")
    zero_variants = variants.where(~is_bit_set).select(*join_keys, "size")
    one_variants = variants.where(is_bit_set).select(
        *join_keys, col("size").alias("more")
    )
    variant_buckets = zero_variants.join(one_variants.hint("merge"), join_keys).select(
        "segment",
        explode(array("variant", expr("variant | shiftleft(1L, wildcard)"))).alias(
            "value"
        ),
        struct(xxhash64(*join_keys).alias("bucket"), expr("size + more AS size")).alias(
            "in"
        ),
    )
    exact_buckets = value_counts.where("size > 1").select(
        "segment", "value", struct(xxhash64("segment", "value").alias("bucket"), "size")
    )
    # The list is bounded: a value is in at most one bucket per bit, plus its exact-match bucket.
    buckets = (
        variant_buckets.union(exact_buckets)
        .groupBy("segment", "value")
        .agg(collect_list("in").alias("in"))
    )
    assignments = segments.join(stored(buckets).hint("merge"), ["segment", "value"])
    return assignments.select("node", "bits", inline("in"))


def _verify_candidates(
    members: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Compare pairs within each bucket and link each member to its component's smallest node."""

    def verify_batch(buckets: pa.Array) -> list[pa.Array]:
        nodes = buckets.flatten()
        sizes = buckets.value_lengths().to_numpy()
        simhashes = nodes.field("simhash").to_numpy().view(np.uint64)
        roots = _label_components(
            len(nodes), *_find_near_pairs(simhashes, sizes, max_distance)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return [nodes.take(non_roots), nodes.take(roots[non_roots])]

    node_type = members.schema["node"].dataType
    buckets = (
        members.groupBy("bucket").agg(sort_array(collect_list("node"))).drop("bucket")
    )
    slicer = partial(slice_by_items, n_items=max(_EDGE_BATCH_SIZE // bucket_size, 1))
    return map_slices(
        buckets,
        verify_batch,
        StructType().add("node", node_type).add("parent", node_type),
        slicer,
    )


def _find_near_pairs(
    simhashes: np.ndarray, sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array of index pairs that share a bucket and are within `max_distance`.

    Buckets are consecutive ranges of `simhashes` with the given `sizes`.
    """
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(simhashes))
    pairs = [np.zeros((2, 0), np.int64)]
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(simhashes[indices] ^ simhashes[indices + offset])
            <= max_distance
        ]
        pairs.append(np.stack([matches, matches + offset]))
    return np.concatenate(pairs, axis=1)


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
