"""Routes samples to subtrees for training and scoring.

Only the top of each tree, down to its subtree roots, is broadcast. Each sample traverses the top
map-side and is then shuffled to the task that owns the subtree it reaches. This shuffles one copy
of the samples per tree, so trees are processed in waves and shuffle files are freed after each wave.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from sensorgrid.models.trees.nodes import (
    NULL_INDEX,
    MAX_TOP_NODES,
    TreeTraverser,
    pick,
    group_nodes_by,
)
from sensorgrid.models.trees.samples import TASK_ROWS, iter_sample_blocks, sample_dtype
from sensorgrid.operators.keyed import Dimension
from sensorgrid.runtime import (
    SHUFFLE_CLEANUP_SETTING,
    broadcast_object,
    materialize,
    with_buffered_input,
    override_conf,
)

# Trees are grouped so that each broadcast holds at most about this many top nodes.
_BROADCAST_NODES = 500_000
_NODES_PER_TASK = 1_000_000
# Approximate number of rows shuffled per wave. A wave always includes at least one tree.
_WAVE_ROWS = 2**25
_BLOCKS_PER_MERGE = 6
# Transpose this many rows at a time so that they fit in the CPU cache.
_TRANSPOSE_ROWS = 1024

# Node columns that are not needed for scoring.
_STATISTIC_COLUMNS = ("depth", "n_draws", "gain")

# Maps a tree ID and samples to the `sum_no` each prediction is added to, or NULL_INDEX to skip it.
VoteFn = Callable[[int, np.ndarray], np.ndarray]


def group_trees_for_broadcast(
    top_sizes: Sequence[float], shuffle_rows: Sequence[int] | None = None
) -> list[list[int]]:
    """Split tree indices into consecutive groups whose tops can be broadcast together.

    If `shuffle_rows` gives the samples shuffled per tree, each group is also limited to one wave.
    """
    group_ids = (np.cumsum(top_sizes) - top_sizes) // _BROADCAST_NODES
    if shuffle_rows is not None:
        group_ids += (np.cumsum(shuffle_rows) - shuffle_rows) // _WAVE_ROWS
    return [
        np.flatnonzero(group_ids == group_id).tolist()
        for group_id in np.unique(group_ids)
    ]


def shuffle_cleanup_between_waves(
    spark: SparkSession, waves: Sequence
) -> AbstractContextManager:
    """Return a context in which materializing a wave frees its shuffle files (no-op for one wave)."""
    return (
        override_conf(spark, SHUFFLE_CLEANUP_SETTING)
        if len(waves) > 1
        else nullcontext()
    )


class SubtreeRouter:
    """Holds the tops of a group of trees and assigns each subtree to a `task`.

    Trees that consist of a single subtree all need the same samples. They share tasks, up to a
    `budget` of their `costs`, so that a sample is shuffled once per task instead of once per tree.
    """

    def __init__(
        self, tops: Sequence[np.ndarray], costs: Sequence[float], budget: float
    ) -> None:
        self.walkers = {int(top["tree"][0]): TreeTraverser(top) for top in tops}
        nodes = np.concatenate(tops)
        self.parts = nodes[nodes["part"] != NULL_INDEX]
        is_single_subtree = np.array([top["part"][0] != NULL_INDEX for top in tops])
        costs = np.asarray(costs)[is_single_subtree]
        shared_tasks = np.unique(
            (np.cumsum(costs) - costs / 2) // budget, return_inverse=True
        )[1]
        self.n_shared, is_whole_tree = len(set(shared_tasks)), self.parts["node"] == 0
        self.task = self.n_shared + np.cumsum(~is_whole_tree) - 1
        self.task[is_whole_tree] = shared_tasks
        self._ways = {}
        for tree in np.unique(self.parts["tree"][~is_whole_tree]).tolist():
            tree_mask = self.parts["tree"] == tree
            roots = self.parts["node"][tree_mask]
            task_by_root = dict(zip(roots.tolist(), self.task[tree_mask].tolist()))
            self._ways[tree] = self.walkers[tree].ways_to(roots), task_by_root

    def deal(
        self, block: np.ndarray, sample_filter: Callable[[int, np.ndarray], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Route a block, yielding batches of task IDs with the samples each task needs."""
        for task in range(self.n_shared):
            yield np.array([task]), [block]
        columns = np.empty(block["values"].shape[::-1])
        for chunk in (
            slice(start, start + _TRANSPOSE_ROWS)
            for start in range(0, len(block), _TRANSPOSE_ROWS)
        ):
            columns[:, chunk] = block["values"][chunk].T
        for tree, (paths, task_by_root) in self._ways.items():
            rows = np.flatnonzero(sample_filter(tree, block))
            if rows_by_root := dict(self.walkers[tree].arrivals(columns, rows, paths)):
                tasks = np.array([task_by_root[root] for root in rows_by_root])
                yield tasks, [
                    pick(block, subtree_rows) for subtree_rows in rows_by_root.values()
                ]


def _serialize_samples(samples: np.ndarray) -> bytes:
    """Serialize samples as an 8-byte uncompressed size followed by zstd-compressed records."""
    return samples.nbytes.to_bytes(8) + pa.compress(
        samples.tobytes(), "zstd", asbytes=True
    )


def partition_samples(
    samples: DataFrame,
    n_features: int,
    route_fn: Callable[[np.ndarray], Iterable[tuple]],
    encode: Callable[[np.ndarray], bytes] = _serialize_samples,
    *,
    are_few: bool = False,
) -> DataFrame:
    """Assign samples to each `task` with `route_fn`, serialized as `records` blocks of `n_rows`.

    Set `are_few` when few samples are routed. The cost of a block then depends on the nodes it
    visits, so several blocks are merged before routing.
    """

    @with_buffered_input
    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in batched(
            iter_sample_blocks(batches, n_features), _BLOCKS_PER_MERGE if are_few else 1
        ):
            for tasks, task_samples in route_fn(
                np.frombuffer(b"".join(blocks), blocks[0].dtype)
            ):
                sizes = pa.array(map(len, task_samples), pa.int64())
                records = pa.array(map(encode, task_samples), pa.binary())
                yield pa.record_batch(
                    [tasks, sizes, records], ["task", "n_rows", "records"]
                )

    return samples.mapInArrow(
        route_batches, "task bigint, n_rows bigint, records binary"
    )


def _deserialize_samples(blocks: Iterable[bytes], n_features: int) -> np.ndarray:
    """Deserialize one task's blocks, sorted by key so the order does not depend on the shuffle."""
    records = (
        pa.decompress(block[8:], int.from_bytes(block[:8]), "zstd") for block in blocks
    )
    samples = np.frombuffer(b"".join(records), sample_dtype(n_features))
    return pick(samples, np.argsort(samples["key"]))


def map_sample_partitions(
    blocks: DataFrame,
    n_features: int,
    n_partitions: int,
    task_fn: Callable[[int, np.ndarray], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `task_fn` to each task's ID and samples from `partition_samples`, one task at a time."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for task, task_rows in groupby(rows, itemgetter("task")):
            yield from task_fn(
                task,
                _deserialize_samples(map(itemgetter("records"), task_rows), n_features),
            )

    partitioned = blocks.repartitionById(n_partitions, col("task").cast("int"))
    return partitioned.sortWithinPartitions("task").mapInArrow(
        process_partition, schema
    )


def sum_tree_predictions(
    nodes: DataFrame, samples: DataFrame, n_features: int, vote_fn: VoteFn
) -> DataFrame:
    """Sum predictions into `total` and count `n_trees`, per `row` and `sum_no` from `vote_fn`.

    The node table may be far too large to broadcast, so each subtree is cogrouped with its samples.
    Subtrees that receive many samples are replicated across tasks to handle skew.
    """
    sizes = nodes.groupBy("tree").agg(count_if(col("node") < MAX_TOP_NODES), count("*"))
    trees, top_sizes, n_nodes = np.array(sorted(sizes.collect())).T
    cores = nodes.sparkSession.sparkContext.defaultParallelism
    is_split = top_sizes > 1
    waves = group_trees_for_broadcast(
        top_sizes, is_split * samples.count() if is_split.any() else None
    )

    def score_wave(wave: list[int]) -> DataFrame:
        in_wave = col("tree").between(*trees[wave][[0, -1]].tolist())
        wave_nodes = nodes.where(in_wave).drop(*_STATISTIC_COLUMNS)
        tops = group_nodes_by(
            wave_nodes.where(col("node") < MAX_TOP_NODES).toArrow(), "tree"
        )
        router = SubtreeRouter(
            tops, n_nodes[wave], min(_NODES_PER_TASK, n_nodes[wave].sum() / cores)
        )
        return _merge_partial_sums(
            _compute_partial_sums(wave_nodes, samples, n_features, vote_fn, router)
        )

    if len(waves) == 1:
        return score_wave(waves[0])
    with shuffle_cleanup_between_waves(nodes.sparkSession, waves):
        return _merge_partial_sums([materialize(score_wave(wave)) for wave in waves])


def _merge_partial_sums(partial_sums: Sequence[DataFrame]) -> DataFrame:
    grouped = reduce(DataFrame.union, partial_sums).groupBy("row", "sum_no")
    return grouped.agg(F.sum("n_trees").alias("n_trees"), F.sum("total").alias("total"))


def _compute_partial_sums(
    nodes: DataFrame,
    samples: DataFrame,
    n_features: int,
    vote_fn: VoteFn,
    router: SubtreeRouter,
) -> list[DataFrame]:
    """Compute partial sums from the subtrees and from top leaves too large to become subtrees."""
    spark = nodes.sparkSession
    schema = "row bigint, sum_no bigint, n_trees bigint, total double"
    broadcast_router = broadcast_object(spark, router)

    def predict_votes(
        tree: int, traverser: TreeTraverser, block: np.ndarray
    ) -> pa.Table:
        sum_no = vote_fn(tree, block)
        selected = np.flatnonzero(sum_no != NULL_INDEX)
        columns = [
            block["row"][selected],
            sum_no[selected],
            traverser.estimates(block["values"][selected]),
        ]
        return pa.table(columns, ["row", "sum_no", "estimate"])

    def aggregate_votes(tables: Iterable[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(
            ["row", "sum_no"], use_threads=False
        )
        sums = grouped.aggregate([("estimate", "count"), ("estimate", "sum")])
        return sums.rename_columns(
            {"estimate_count": "n_trees", "estimate_sum": "total"}
        )

    def score_subtrees(task_nodes: pa.Table, blocks: pa.Table) -> pa.Table:
        block = _deserialize_samples(blocks["records"].to_pylist(), n_features)
        subtrees = group_nodes_by(task_nodes, "tree", "part")
        return aggregate_votes(
            predict_votes(int(subtree["tree"][0]), TreeTraverser(subtree), block)
            for subtree in subtrees
        )

    def score_top_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtrees = broadcast_router.value.parts
        for block in iter_sample_blocks(batches, n_features):
            votes = []
            for tree, traverser in broadcast_router.value.walkers.items():
                leaves = traverser.ends(block["values"])
                roots = subtrees["node"][subtrees["tree"] == tree]
                votes.append(
                    predict_votes(tree, traverser, block[~np.isin(leaves, roots)])
                )
            yield from aggregate_votes(votes).to_batches()

    def route_block(block: np.ndarray) -> Iterator[tuple]:
        return broadcast_router.value.deal(
            block, lambda tree, samples: vote_fn(tree, samples) != NULL_INDEX
        )

    blocks = partition_samples(samples, n_features, route_block)
    n_copies = ceil(F.sum("n_rows") / TASK_ROWS).alias("n_copies")
    block_sizes = partition_samples(samples, n_features, route_block, lambda _: b"")
    replica_counts = Dimension.of(block_sizes.groupBy("task").agg(n_copies))
    assignments = {
        "tree": router.parts["tree"],
        "part": router.parts["node"],
        "task": router.task,
    }
    assignments = spark.createDataFrame(
        pa.table({name: array.copy() for name, array in assignments.items()})
    )
    assigned_nodes = replica_counts.attach(
        nodes.join(broadcast(assignments), ["tree", "part"]), ["task"], "inner"
    )
    assigned_nodes = assigned_nodes.withColumn(
        "copy", explode(sequence(lit(0), col("n_copies") - 1))
    )
    blocks = replica_counts.attach(blocks, ["task"], "inner")
    blocks = blocks.withColumn("copy", pmod(xxhash64("records"), "n_copies"))
    blocks = blocks.select("task", "copy", "records").toDF(
        "its_task", "its_copy", "records"
    )
    cogrouped = assigned_nodes.drop("n_copies").groupBy("task", "copy")
    cogrouped = cogrouped.cogroup(blocks.groupBy("its_task", "its_copy"))
    sums = [cogrouped.applyInArrow(score_subtrees, schema)]
    n_top_leaves = sum(
        (len(traverser.left) + 1) // 2 for traverser in router.walkers.values()
    )
    return (
        [*sums, samples.mapInArrow(score_top_leaves, schema)]
        if n_top_leaves > len(router.parts)
        else sums
    )
