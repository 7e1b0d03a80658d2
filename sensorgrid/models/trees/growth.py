"""Distributed training of many trees at once, each with its own settings and held-out fold.

Nodes too large for a single task are split using histograms that Spark aggregates across all
partitions; one pass covers the open nodes of all trees. Shallow trees have few enough nodes to be
trained this way down to the leaves, without shuffling their rows. In deeper trees, each smaller
node becomes the root of a subtree, whose rows are shuffled to one task that trains it and emits its
nodes as rows. The same applies to a whole tree that fits in one task, and to a small node that
cannot be split at any bin edge.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, least, lit, max_by, struct, when

from sensorgrid.models.trees.histograms import (
    NO_CUT,
    NO_FEATURE_SUBSET,
    BinnedShards,
    TreeLevel,
    init_splits,
    siblings,
)
from sensorgrid.models.trees.nodes import (
    NODE_DTYPE,
    NODE_SCHEMA,
    NULL_INDEX,
    TreeTraverser,
    make_leaves,
    pick,
    to_arrow,
)
from sensorgrid.models.trees.parts import (
    SubtreeRouter,
    partition_samples,
    shuffle_cleanup_between_waves,
    group_trees_for_broadcast,
    map_sample_partitions,
)
from sensorgrid.models.trees.samples import (
    RANDOM_BITS,
    SEED,
    TASK_ROWS,
    Samples,
    iter_sample_blocks,
    splitmix64,
    derive_salt,
    uniform,
)
from sensorgrid.models.trees.subtrees import RankedSamples, SplitRules, between
from sensorgrid.runtime import (
    broadcast_object,
    materialize,
    with_buffered_input,
    get_shuffle_partitions,
    create_local_df,
)

# A forest of this depth is small enough to broadcast, regardless of the training set size.
FOREST_DEPTH = 12
FOREST_BINS = 32

# Fixed cost per tree, in units of sample percentage times candidate features.
_TREE_COST = 150

# Up to this depth, a tree's histograms are smaller than a per-tree copy of the rows.
_SHALLOW_DEPTH = 14
# This many leading hash bits determine the bootstrap count of nearly all samples.
_LEADING_BITS = 12

_CELL_KEY_COLUMNS = ("tree", "node", "feature", "value")
# Maps each histogram cell statistic to its (source column, aggregate function).
_CELL_AGGREGATIONS = {
    "n": ("n", "sum"),
    "total": ("total", "sum"),
    "least_label": ("label", "min"),
    "most_label": ("label", "max"),
}
_CELL_SCHEMA = """
    tree bigint, node bigint, feature bigint, value double, n bigint, total double,
    least_label double, most_label double"""


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a forest of squared-error trees; defaults match the production model.

    Each tree samples about `sample_percent` of the rows with replacement. A split considers either
    'sqrt' (rounded down) or 'all' of the features, and tries further subsets of that size until one
    yields a valid split. A `depth` of None means unlimited. Nodes with more than `task_rows` rows
    only try the edges of `bins` bins, falling back to exact values if no edge gives a valid split.
    If the dataset exceeds `task_rows` and `depth` is at most 14, smaller nodes also use bins, as
    long as some feature has a valid binned split.
    """

    n_trees: int = 100
    max_features: str = "sqrt"
    sample_percent: int = 100
    depth: int | None = FOREST_DEPTH
    min_leaf: int = 5
    bins: int = FOREST_BINS
    task_rows: int = TASK_ROWS
    seed: int = SEED

    @property
    def is_shallow(self) -> bool:
        """Whether every level of a tree can be trained from histograms."""
        return self.depth is not None and self.depth <= _SHALLOW_DEPTH

    def top_size(self, n_rows: int) -> float:
        """Estimate the maximum node count of the top tree, which rows traverse before a shuffle."""
        if self.is_shallow and n_rows > self.task_rows:
            return 2**self.depth
        # A subtree holds about half of `task_rows`, and the top tree has two nodes per subtree.
        return 1 + 4 * n_rows / self.task_rows

    def rules(self, n_features: int) -> SplitRules:
        """Return the split constraints for these settings."""
        n_candidates = {"sqrt": math.isqrt(n_features), "all": n_features}[
            self.max_features
        ]
        return SplitRules(n_candidates, self.min_leaf, self.depth)

    def trees(self, held_out: int = NULL_INDEX) -> list["Tree"]:
        """Return the tree specs for a held-out fold. A smaller forest is a prefix of this list."""
        return [
            Tree(self, tree_number, held_out) for tree_number in range(self.n_trees)
        ]


@dataclass(frozen=True)
class Tree:
    """Specification of a single untrained tree in a forest."""

    settings: ForestSettings
    number: int
    held_out: int

    def draws(self, samples: np.ndarray) -> np.ndarray:
        """Return Poisson bootstrap counts, which approximate sampling with replacement."""
        salt, cdf_bounds, prefix_lookup = self._chance
        hashes = splitmix64(samples["key"], salt)
        counts = pick(prefix_lookup, (hashes >> 64 - _LEADING_BITS).view(np.int64))
        ambiguous = np.flatnonzero(counts == NULL_INDEX)
        counts[ambiguous] = cdf_bounds.searchsorted(
            (hashes[ambiguous] >> 64 - RANDOM_BITS).view(np.int64)
        )
        return (
            counts
            if self.held_out == NULL_INDEX
            else counts * (samples["fold"] != self.held_out)
        )

    @cached_property
    def _chance(self) -> tuple[np.uint64, np.ndarray, np.ndarray]:
        """The bootstrap salt, the Poisson CDF scaled to the hash range, and a lookup table.

        The table maps leading hash bits to a count, or to NULL_INDEX if the other bits are needed.
        """
        rate = self.settings.sample_percent / 100
        pmf = np.cumprod([math.exp(-rate), *(rate / np.arange(1, 20))])
        cdf_bounds = (np.cumsum(pmf) * 2.0**RANDOM_BITS).astype(np.int64)
        starts = np.arange(2**_LEADING_BITS + 1) << RANDOM_BITS - _LEADING_BITS
        min_counts = cdf_bounds.searchsorted(starts[:-1])
        max_counts = cdf_bounds.searchsorted(starts[1:] - 1)
        prefix_lookup = np.where(
            min_counts == max_counts, min_counts, NULL_INDEX
        ).astype(np.int8)
        return derive_salt(self.settings.seed, self.number), cdf_bounds, prefix_lookup

    def turns(self, nodes: np.ndarray, n_features: int) -> np.ndarray:
        """Return the order in which each of the given top-tree nodes tries the features."""
        if self.settings.max_features == "all":
            return np.tile(np.arange(n_features), (len(nodes), 1))
        keys = nodes[:, None] * n_features + np.arange(n_features)
        return uniform(keys, self.settings.seed, self.number, n_features).argsort(
            axis=1
        )

    def random(self, node: int) -> np.random.Generator:
        """Return the seeded random generator for the subtree rooted at `node`."""
        return np.random.default_rng([self.settings.seed, self.number, node])


class _TopTree:
    """The upper part of a tree: nodes split from histograms, plus the subtree roots below them.

    `found` holds the statistics and best splits computed so far for the level's `open` nodes.
    Binned rows cannot be routed through a split inside a bin, so `by_bins` is False below one.
    """

    def __init__(self, tree_idx: int, tree: Tree, n_rows: int, n_features: int) -> None:
        self.place = tree_idx
        self.tree = tree
        self.n_features = n_features
        self.rules = tree.settings.rules(n_features)
        self.nodes = make_leaves(1)
        self.most_draws = tree.settings.task_rows * tree.settings.sample_percent / 100
        self.open = np.arange(int(n_rows > tree.settings.task_rows))
        self.found, self.by_bins = init_splits(len(self.open)), np.ones(
            len(self.open), bool
        )
        self.cuts = np.full(1, NO_CUT, np.uint8)
        # Histogram cell counts are stored as 32-bit integers.
        n_draws = n_rows * tree.settings.sample_percent / 100
        self.inherits = tree.settings.max_features == "all" and n_draws < 2**31
        self.nodes["tree"], self.nodes["part"] = tree_idx, (
            NULL_INDEX if len(self.open) else 0
        )

    def level(self) -> TreeLevel:
        """Build the `TreeLevel` of the open nodes that binned rows can reach."""
        nodes = self.nodes
        depth = int(self.nodes["depth"][-1])
        left = np.where(self.cuts == NO_CUT, nodes["node"], nodes["left"]).astype(
            np.int32
        )
        routing = left, nodes["feature"].clip(0), self.cuts
        reachable = self.open[self.by_bins]
        n_draws = nodes["n_draws"]
        sibling_ids = siblings(reachable)
        is_larger = np.isin(sibling_ids, reachable) & (
            n_draws[reachable] + reachable % 2 > n_draws[sibling_ids]
        )
        samplers = self.tree.draws, self.tree.turns
        return TreeLevel(
            reachable, depth, *routing, self.rules, *samplers, self.inherits, is_larger
        )

    def unsplit(self, subset_idx: int) -> np.ndarray:
        """Return the large nodes with no valid split in this feature subset or any earlier one."""
        pending = (
            self._may_split() & self._is_large() & (self.found["offer"] > subset_idx)
        )
        return self.open[
            pending & (subset_idx * self.rules.n_offered < self.n_features)
        ]

    def offers(self, subset_idx: int) -> tuple[TreeTraverser, np.ndarray]:
        """Return a traverser and each node's candidate features for exact splits, or NULL_INDEX."""
        subset_size = self.rules.n_offered
        nodes = self.unsplit(subset_idx)
        candidates = np.full((len(self.nodes), subset_size), NULL_INDEX)
        feature_order = self.tree.turns(nodes, self.n_features)
        candidates[nodes] = np.roll(feature_order, -subset_idx * subset_size, axis=1)[
            :, :subset_size
        ]
        return TreeTraverser(self.nodes), candidates

    def note(self, best: dict, subset_idx: int) -> None:
        """Record the result of an exact split search for one node."""
        split = self.found[self.open.searchsorted(best["node"])]
        for name in _CELL_AGGREGATIONS:
            split[name] = best[name]
        if best["gain"] is not None:
            for name in ("feature", "gain", "n_left", "total_left"):
                split[name] = best[name]
            split["offer"], split["cut"] = subset_idx, NO_CUT
            split["threshold"] = between(best["value"], best["next_value"])

    def advance(self) -> None:
        """Apply each open node's best split and open the children that stay in the top tree."""
        nodes = self.nodes
        splits = self.found
        has_split = self.found["offer"] != NO_FEATURE_SUBSET
        is_subtree_root = ~has_split & self._may_split() & ~self._is_large() | (
            splits["n"] == 0
        )
        nodes["part"][self.open[is_subtree_root]] = self.open[is_subtree_root]
        nodes["n_draws"][self.open] = splits["n"]
        nodes["value"][self.open] = _clipped_means(splits["total"], splits["n"], splits)
        has_split &= self._may_split() & self.rules.allow(nodes[self.open])
        parents = self.open[has_split]
        splits = splits[has_split]
        for name in ("feature", "threshold", "gain"):
            nodes[name][parents] = splits[name]
        nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
        self.cuts[parents] = splits["cut"]

        children = _children(nodes[parents], splits)
        is_binned = np.repeat(splits["cut"] != NO_CUT, 2)
        in_top_tree = (
            children["n_draws"] > self.most_draws
        ) | is_binned & self.tree.settings.is_shallow
        can_split = self.rules.allow(children)
        children["part"] = np.where(
            can_split & ~in_top_tree, children["node"], NULL_INDEX
        )
        self.open, self.by_bins = (
            children["node"][can_split & in_top_tree],
            is_binned[can_split & in_top_tree],
        )
        self.nodes, self.found = np.concatenate([nodes, children]), init_splits(
            len(self.open)
        )
        self.cuts = np.pad(self.cuts, (0, len(children)), constant_values=NO_CUT)

    def _may_split(self) -> np.ndarray:
        return self.found["least_label"] != self.found["most_label"]

    def _is_large(self) -> np.ndarray:
        return (self.nodes["n_draws"][self.open] > self.most_draws) | (self.open == 0)


def _clipped_means(total: np.ndarray, n: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return mean labels, clipped to the observed label range to guard against rounding error."""
    return np.clip(total / n.clip(1), splits["least_label"], splits["most_label"])


def _children(parents: np.ndarray, splits: np.ndarray) -> np.ndarray:
    pairs = make_leaves(2 * len(parents)).reshape(2, -1)
    pairs["tree"], pairs["depth"] = parents["tree"], parents["depth"] + 1
    pairs["node"] = [parents["left"], parents["left"] + 1]
    pairs["n_draws"] = [splits["n_left"], splits["n"] - splits["n_left"]]
    totals = np.array([splits["total_left"], splits["total"] - splits["total_left"]])
    pairs["value"] = _clipped_means(totals, pairs["n_draws"], splits)
    return pairs.T.ravel()


def grow_trees(samples: Samples, trees: Sequence[Tree]) -> DataFrame:
    """Train the trees and return their materialized nodes; `tree` is the index into `trees`."""
    n_features, node_dfs = len(samples.features), []
    with ExitStack() as stack:

        @cache
        def get_shards(n_bins: int) -> BinnedShards:
            return stack.enter_context(closing(BinnedShards(samples, n_bins)))

        for group in group_trees_for_broadcast(
            [tree.settings.top_size(samples.n_rows) for tree in trees]
        ):
            top_trees = [
                _TopTree(tree_idx, trees[tree_idx], samples.n_rows, n_features)
                for tree_idx in group
            ]
            while active := [top for top in top_trees if len(top.open)]:
                _find_binned_splits(
                    get_shards, [top for top in active if top.by_bins.any()]
                )
                _find_exact_splits(samples, active, trees)
                for top in active:
                    top.advance()
            node_dfs += _finish_trees(samples, top_trees)
    return reduce(DataFrame.union, node_dfs)


def _find_binned_splits(
    get_shards: Callable[[int], BinnedShards], top_trees: Sequence[_TopTree]
) -> None:
    for n_bins in {top.tree.settings.bins for top in top_trees}:
        group = [top for top in top_trees if top.tree.settings.bins == n_bins]
        splits_by_tree = get_shards(n_bins).best_splits(
            {top.place: top.level() for top in group}
        )
        for top in group:
            top.found[top.by_bins] = splits_by_tree[top.place]


def _find_exact_splits(
    samples: Samples, top_trees: Sequence[_TopTree], trees: Sequence[Tree]
) -> None:
    """Try exact splits on earlier feature subsets before a large node falls back to a later one."""
    for subset_idx in count():
        if not (
            top_trees := [top for top in top_trees if len(top.unsplit(subset_idx))]
        ):
            return
        tops_by_idx = {top.place: top for top in top_trees}
        for best in (
            _best_splits(_histograms(samples, top_trees, subset_idx), trees)
            .toArrow()
            .to_pylist()
        ):
            tops_by_idx[best["tree"]].note(best, subset_idx)


def _histograms(
    samples: Samples, top_trees: Sequence[_TopTree], subset_idx: int
) -> DataFrame:
    """Compute `_CELL_AGGREGATIONS` per unsplit node, candidate feature and feature `value`."""
    n_features = len(samples.features)
    plans = [(top.place, top.tree, *top.offers(subset_idx)) for top in top_trees]
    plans_bc = broadcast_object(samples.table.sparkSession, plans)

    @with_buffered_input
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_sample_blocks(batches, n_features):
            values = np.ascontiguousarray(block["values"])
            for tree_idx, tree, traverser, candidates in plans_bc.value:
                counts = tree.draws(block)
                nodes = traverser.ends(values)
                rows = np.flatnonzero(
                    (counts > 0) & (candidates[nodes, 0] != NULL_INDEX)
                )
                rows, feature = (
                    np.repeat(rows, candidates.shape[1]),
                    candidates[nodes[rows]].ravel(),
                )
                value = values[rows, feature]
                label = block["label"][rows]
                node = nodes[rows]
                cells = dict(
                    zip(
                        _CELL_KEY_COLUMNS,
                        (np.full(len(rows), tree_idx), node, feature, value),
                    )
                )
                cells |= dict(n=counts[rows], total=counts[rows] * label, label=label)
                grouped = pa.table(cells).group_by(
                    list(_CELL_KEY_COLUMNS), use_threads=False
                )
                partial_aggs = grouped.aggregate(list(_CELL_AGGREGATIONS.values()))
                yield from partial_aggs.rename_columns(
                    [*_CELL_KEY_COLUMNS, *_CELL_AGGREGATIONS]
                ).to_batches()

    agg_exprs = [
        expr(f"{agg_func}({name}) AS {name}")
        for name, (_, agg_func) in _CELL_AGGREGATIONS.items()
    ]
    return (
        samples.table.mapInArrow(aggregate_partition, _CELL_SCHEMA)
        .groupBy(*_CELL_KEY_COLUMNS)
        .agg(*agg_exprs)
    )


def _best_splits(cells: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Return each node's totals and highest-gain split; `gain` is null if no split is valid."""
    feature_window = Window.partitionBy(*_CELL_KEY_COLUMNS[:-1])
    ordered_window = feature_window.orderBy("value")
    splits = cells.select(
        *_CELL_KEY_COLUMNS,
        lead("value").over(ordered_window).alias("next_value"),
        *(F.sum(name).over(feature_window).alias(name) for name in ("n", "total")),
        *(
            F.sum(name).over(ordered_window).alias(f"{name}_left")
            for name in ("n", "total")
        ),
        F.min("least_label").over(feature_window).alias("least_label"),
        F.max("most_label").over(feature_window).alias("most_label"),
    )
    n_left = col("n_left")
    n_right = col("n") - col("n_left")
    mean_diff = (
        col("total_left") / n_left - (col("total") - col("total_left")) / n_right
    )
    min_leaf_sizes = lit(np.array([tree.settings.min_leaf for tree in trees]))
    is_valid = least(n_left, n_right) >= min_leaf_sizes[col("tree").cast("int")]
    splits = splits.withColumn(
        "gain", when(is_valid, mean_diff * mean_diff * n_left * n_right / splits.n)
    )
    best = max_by(struct(*splits.columns[2:]), struct("gain", "feature", "value"))
    return (
        splits.groupBy("tree", "node")
        .agg(best.alias("best"))
        .select("tree", "node", "best.*")
    )


def _finish_trees(samples: Samples, top_trees: Sequence[_TopTree]) -> list[DataFrame]:
    """Train the remaining subtrees and return the materialized top-tree and subtree nodes."""
    spark, node_dfs = samples.table.sparkSession, []
    if top_nodes := [
        nodes
        for top in top_trees
        if len(nodes := top.nodes[top.nodes["part"] == NULL_INDEX])
    ]:
        node_dfs.append(materialize(_nodes_to_dataframe(spark, top_nodes)))
    if with_subtrees := [
        top for top in top_trees if (top.nodes["part"] != NULL_INDEX).any()
    ]:
        shuffle_sizes = [
            top.nodes["n_draws"][top.nodes["part"] != NULL_INDEX].sum()
            for top in with_subtrees
        ]
        waves = group_trees_for_broadcast(np.zeros(len(shuffle_sizes)), shuffle_sizes)
        with shuffle_cleanup_between_waves(spark, waves):
            for wave in waves:
                node_dfs.append(
                    materialize(
                        _grow_subtrees(samples, [with_subtrees[i] for i in wave])
                    )
                )
    return node_dfs


def _nodes_to_dataframe(spark: SparkSession, trees: Sequence[np.ndarray]) -> DataFrame:
    """Convert node arrays to a DataFrame, deserializing them into rows on the executors."""

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                to_arrow(np.frombuffer(data, NODE_DTYPE))
                for data in batch[0].to_pylist()
            )

    serialized_df = create_local_df(
        spark, [(nodes.tobytes(),) for nodes in trees], "nodes binary"
    )
    return serialized_df.mapInArrow(deserialize, NODE_SCHEMA)


def _grow_subtrees(samples: Samples, top_trees: Sequence[_TopTree]) -> DataFrame:
    """Train all subtrees of the given top trees and return their nodes."""
    spark = samples.table.sparkSession
    n_features = len(samples.features)
    costs = [
        top.tree.settings.sample_percent * top.rules.n_offered + _TREE_COST
        for top in top_trees
    ]
    # Cost estimates are rough when trees differ, so run several tasks per core to balance the load.
    tasks_per_core = 1 if len(set(costs)) == 1 else 3
    budget = sum(costs) / (tasks_per_core * spark.sparkContext.defaultParallelism)
    router = SubtreeRouter([top.nodes for top in top_trees], costs, budget)
    plan_bc = broadcast_object(
        spark, (router, {top.place: top.tree for top in top_trees})
    )

    def route_block(block: np.ndarray) -> Iterator[tuple]:
        router, trees = plan_bc.value
        sampling_columns = {name: block[name].copy() for name in ("key", "fold")}
        return router.deal(
            block, lambda tree_idx, _: trees[tree_idx].draws(sampling_columns) > 0
        )

    def train_subtrees(
        task_id: int, task_samples: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        router, trees = plan_bc.value
        ranked = RankedSamples(task_samples)
        row_idx = np.arange(len(task_samples))
        for root in router.parts[router.task == task_id]:
            tree = trees[root["tree"]]
            counts = tree.draws(task_samples)
            rules = tree.settings.rules(n_features)
            # With very few rows the bootstrap sample can be empty; use each training row once.
            bootstrap_idx = np.repeat(
                row_idx,
                counts if counts.any() else task_samples["fold"] != tree.held_out,
            )
            if len(bootstrap_idx):
                yield to_arrow(
                    ranked.grow(root, bootstrap_idx, rules, tree.random(root["node"]))
                )

    n_partitions = max(
        min(len(set(router.task)), get_shuffle_partitions(spark)), router.n_shared, 1
    )
    is_small_shuffle = (
        not router.n_shared and router.parts["n_draws"].sum() < samples.n_rows
    )
    blocks = partition_samples(
        samples.table, n_features, route_block, are_few=is_small_shuffle
    )
    return map_sample_partitions(
        blocks, n_features, n_partitions, train_subtrees, NODE_SCHEMA
    )
