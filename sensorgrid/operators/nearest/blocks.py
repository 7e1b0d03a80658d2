"""Distributed k-nearest-neighbour search for target sets too large for a single task.

Space is partitioned into blocks with similar target counts. Each point is first searched in its
home block, and then only in the other blocks that are closer than its current k-th neighbour.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from sensorgrid.operators.nearest.batch import TargetIndex, to_coordinate_matrix
from sensorgrid.operators.nearest.metrics import Metric
from sensorgrid.runtime import (
    broadcast_object,
    materialize,
    get_shuffle_partitions,
    create_local_df,
)

# Approximate per-task limits on the number of targets and the number of neighbours returned.
TARGETS_PER_TASK = 250_000
NEIGHBORS_PER_TASK = 2_000_000

# Splits are sampled, as in Spark's range partitioning. They affect load balance, not the result.
_MOST_BLOCKS = 50_000
_SAMPLE_PER_BLOCK = 40
_BLOCKS_PER_CORE = 8

_TASK_KEY = ["_block", "_shard", "_part"]


class BlockTree:
    """A k-d tree that partitions the search space. Each leaf is a block."""

    def __init__(self, sample: np.ndarray, leaf_size: int) -> None:
        nodes, splits = [sample], []
        while len(splits) < len(nodes):
            points, nodes[len(splits)] = nodes[len(splits)], None
            if points.shape[1] <= leaf_size or not np.ptp(points, axis=1).any():
                splits.append((0, 0.0, 0))
                continue
            axis = np.argmax(np.ptp(points, axis=1))
            values = points[axis]
            threshold = max(np.median(values), values[values > values.min()].min())
            splits.append((axis, threshold, len(nodes)))
            nodes += [points[:, values < threshold], points[:, values >= threshold]]
        self.axis, self.at, self.first_child = (
            np.array(field) for field in zip(*splits, strict=True)
        )
        self.low = np.full((len(splits), len(sample)), np.inf)
        self.high = -self.low

    def home_of(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the block that contains each embedded point."""
        node_ids = np.zeros(points.shape[1], np.int32)
        while len(active := np.flatnonzero(self.first_child[node_ids])):
            parents = node_ids[active]
            node_ids[active] = self.first_child[parents] + (
                points[self.axis[parents], active] >= self.at[parents]
            )
        return node_ids

    def enclose(
        self, extents: Sequence[tuple[int, Sequence[float], Sequence[float]]]
    ) -> None:
        """Set the bounding box of each block's targets and propagate the boxes up the tree."""
        for block, low, high in extents:
            self.low[block], self.high[block] = low, high
        for node in np.flatnonzero(self.first_child)[::-1]:
            children = slice(self.first_child[node], self.first_child[node] + 2)
            self.low[node], self.high[node] = self.low[children].min(0), self.high[
                children
            ].max(0)

    def within(self, points: np.ndarray, squared_radii: np.ndarray) -> pa.ListArray:
        """Return the blocks whose bounding box is within each embedded point's search radius."""
        point_ids = np.arange(points.shape[1])
        node_ids = np.zeros_like(point_ids)
        matches = [np.empty((2, 0), int)]
        while len(point_ids):
            coords = points.T[point_ids]
            gap = np.maximum(
                self.low[node_ids] - coords, coords - self.high[node_ids]
            ).clip(0)
            squared_dist = np.square(gap).sum(axis=1)
            in_range = np.isfinite(squared_dist) & (
                squared_dist <= squared_radii[point_ids]
            )
            point_ids = point_ids[in_range]
            node_ids = node_ids[in_range]
            is_leaf = self.first_child[node_ids] == 0
            matches.append((point_ids[is_leaf], node_ids[is_leaf]))
            point_ids = np.repeat(point_ids[~is_leaf], 2)
            node_ids = (self.first_child[node_ids[~is_leaf], None] + (0, 1)).ravel()
        point_ids, block_ids = np.concatenate(matches, axis=1)
        offsets = np.concatenate(
            [[0], np.cumsum(np.bincount(point_ids, minlength=points.shape[1]))]
        )
        blocks_by_point = block_ids[np.argsort(point_ids)].astype(np.int32)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), blocks_by_point)


class BlockSearch:
    """Nearest-neighbour search for distinct points over materialized, block-partitioned targets."""

    def __init__(
        self, targets: DataFrame, n_targets: int, axes: list[str], metric: Metric
    ) -> None:
        self.spark = targets.sparkSession
        self.axes = axes
        self.metric = metric
        min_blocks = _BLOCKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        n_blocks = min(
            max(min_blocks, math.ceil(n_targets / TARGETS_PER_TASK)), _MOST_BLOCKS
        )
        fraction = min(1.0, n_blocks * _SAMPLE_PER_BLOCK / max(n_targets, 1))
        sample = to_coordinate_matrix(
            targets.select(axes).sample(fraction, seed=0).toArrow().columns
        )
        tree = BlockTree(
            np.array(metric.embed(sample)), math.ceil(sample.shape[1] / n_blocks)
        )
        self.home = _assign_block(broadcast_object(self.spark, tree), axes, metric)
        self.targets = targets.withColumn("_block", self.home)

        embedded = metric.embed([col(axis) for axis in axes], F)
        low, high = (
            array([agg_fn(axis) for axis in embedded]) for agg_fn in (F.min, F.max)
        )
        block_stats = (
            self.targets.groupBy("_block").agg(low, high, count("*")).collect()
        )
        tree.enclose([row[:3] for row in block_stats])
        self.sizes = {row[0]: row[3] for row in block_stats}
        self.blocks = broadcast_object(self.spark, tree)

    def answer(self, points: DataFrame, k: int, output_field: StructField) -> DataFrame:
        """Add each point's k nearest targets as `output_field`. The points must be distinct."""
        home_queries = materialize(points.withColumn("_block", self.home))
        first_pass = materialize(self._visit(home_queries, k, output_field))
        followup_queries = first_pass.select(
            *points.columns, explode("_onward").alias("_block")
        )
        is_final = (size("_onward") == 0) & col("_whole")
        partial = first_pass.where(~is_final).unionByName(
            self._visit(followup_queries, k, output_field)
        )
        top_k = F.slice(sort_array(flatten(collect_list(output_field.name))), 1, k)
        merged = partial.groupBy(*points.columns).agg(top_k.alias(output_field.name))
        return first_pass.where(is_final).select(*merged.columns).unionByName(merged)

    def _visit(
        self, queries: DataFrame, k: int, output_field: StructField
    ) -> DataFrame:
        """Find each query point's neighbours among the targets in its `_block`.

        Skewed blocks are salted: queries are split into shards and targets into parts. Every shard
        is paired with every part, so task size stays bounded as the data grows.
        """
        split_counts = [
            (
                block,
                math.ceil(n_queries * k / NEIGHBORS_PER_TASK),
                math.ceil(self.sizes.get(block, 1) / (2 * TARGETS_PER_TASK)),
            )
            for block, n_queries in queries.groupBy("_block").count().collect()
        ]

        def salt_and_group(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            splits_df = create_local_df(
                self.spark, split_counts, "_block int, _shard int, _part int"
            )
            return (
                df.join(broadcast(splits_df), "_block", "left")
                .withColumn(salt_col, pmod(F.hash(*self.axes), col(salt_col)))
                .withColumn(
                    replica_col, explode(sequence(lit(0), col(replica_col) - 1))
                )
                .repartition(get_shuffle_partitions(self.spark), *_TASK_KEY)
                .groupBy(*_TASK_KEY)
            )

        point_cols = queries.drop("_block").columns
        query_df = queries.select("_block", *point_cols)
        schema = (
            StructType(list(query_df.schema))
            .add("_shard", "integer")
            .add("_part", "integer")
        )
        schema = schema.add(output_field).add("_near", ArrayType(IntegerType()))
        tree = self.blocks
        axes = self.axes
        metric = self.metric
        arrow_schema = to_arrow_schema(schema)

        def search(points: pa.Table, targets: pa.Table) -> pa.Table:
            coordinates = to_coordinate_matrix(points.select(axes).columns)
            index = TargetIndex(targets.drop_columns(_TASK_KEY), len(axes), metric)
            neighbors, squared_radii = index.nearest_to(coordinates, k)
            # Any part of a block gives a valid bound, so only the first emits candidate blocks.
            squared_radii[points["_part"].to_numpy() > 0] = -1
            candidate_blocks = tree.value.within(
                np.array(metric.embed(coordinates)), squared_radii
            )
            return pa.table(
                [*points.columns, neighbors, candidate_blocks], schema=arrow_schema
            )

        shards = salt_and_group(query_df, "_shard", "_part")
        parts = salt_and_group(self.targets, "_part", "_shard")
        multipart_blocks = [block for block, _, n_parts in split_counts if n_parts > 1]
        results = shards.cogroup(parts).applyInArrow(search, schema)
        return results.select(
            *point_cols,
            output_field.name,
            array_remove("_near", col("_block")).alias("_onward"),
            (~col("_block").isin(multipart_blocks)).alias("_whole"),
        )


def _assign_block(tree: Broadcast, axes: Sequence[str], metric: Metric) -> Column:
    @arrow_udf("int")
    def home_block(*coordinates: pa.Array) -> pa.Array:
        return pa.array(
            tree.value.home_of(
                np.array(metric.embed(to_coordinate_matrix(coordinates)))
            )
        )

    return home_block(*axes)
