"""Histogram-based split finding for the open nodes of many trees in a single pass.

Rows are binned once, to one byte per feature, and cached in shards of bounded size. Each task
aggregates its shard's bootstrap counts by node, feature and bin. Only these partial histograms are
shuffled, to the task that merges them for their tree, and the driver collects one split per node.

When every node considers all features, histogram subtraction is used: only the smaller sibling is
aggregated, and the larger one is derived from the parent histogram, which is stored for one level.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import array_position, col, explode, lit, sequence

from sensorgrid.models.trees.crowns import (
    MAX_SPLIT_CONDITIONS,
    get_top_levels,
    allocate_condition_bits,
    note_answers,
    traverse_top_levels,
)
from sensorgrid.models.trees.nodes import NULL_INDEX, pick
from sensorgrid.models.trees.samples import (
    BLOCK_ROWS,
    Samples,
    bin_features,
    iter_sample_blocks,
)
from sensorgrid.models.trees.subtrees import SplitRules
from sensorgrid.runtime import (
    IterationCheckpointer,
    broadcast_object,
    with_buffered_input,
    small_arrow_batches,
)

# Sentinels: no bin index exceeds NO_CUT, and no feature subset index reaches NO_FEATURE_SUBSET.
NO_CUT = 255
NO_FEATURE_SUBSET = 2**31 - 1

# A node's bootstrap count and label statistics, plus the best split from the first feature subset
# (`offer`) that has a valid one. Bins up to and including `cut` go left.
SPLIT_DTYPE = np.dtype(
    [
        *(("n", "i8"), ("total", "f8"), ("least_label", "f8"), ("most_label", "f8")),
        *(("offer", "i4"), ("feature", "i4"), ("cut", "u1"), ("threshold", "f8")),
        *(("gain", "f8"), ("n_left", "i8"), ("total_left", "f8")),
    ]
)

_SHARD_BYTES = 96 * 2**20
_TURNS_PER_BATCH = 8
# Features are aggregated in pairs if the joint histogram averages at least this many rows per cell.
_ROWS_PER_CELL = 12
_SAMPLE_FIELDS = (("key", "i8"), ("fold", "i4"), ("label", "f8"))
_BLOCK_SCHEMA = "copy bigint, key binary, fold binary, label binary, bins binary"
_HISTOGRAM_SCHEMA = """
    level bigint, turn bigint, n_turns bigint, slots binary, filled binary, counts binary,
    totals binary, labels binary"""


def init_splits(n: int) -> np.ndarray:
    """Return `n` empty split records for nodes that have not been evaluated yet."""
    splits = np.zeros(n, SPLIT_DTYPE)
    splits["offer"], splits["cut"] = NO_FEATURE_SUBSET, NO_CUT
    splits["least_label"], splits["most_label"] = np.inf, -np.inf
    return splits


@dataclass(frozen=True)
class TreeLevel:
    """A tree's open `nodes` at one `depth`, with the arrays that route binned rows to them.

    A node's slot is its index in `nodes`. `left`, `feature` and `cut` cover all nodes so far, and
    terminal nodes point to themselves. `draws` returns bootstrap counts, and `turns` returns each
    node's feature order. If all nodes share that order, `inherits` enables histogram subtraction:
    a node that `is_larger` than its open sibling is not aggregated directly.
    """

    nodes: np.ndarray
    depth: int
    left: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    rules: SplitRules
    draws: Callable[[dict], np.ndarray]
    turns: Callable[[np.ndarray, int], np.ndarray]
    inherits: bool
    is_larger: np.ndarray

    @property
    def is_heir(self) -> np.ndarray:
        """Whether each open node's histogram is derived as its parent's minus its sibling's."""
        return self.is_larger & self.inherits

    def heirs_of(self, parents: np.ndarray) -> np.ndarray:
        """Return the slot of each parent's child that is derived by subtraction, or NULL_INDEX."""
        slot_by_node = np.full(len(self.left) + 1, NULL_INDEX)
        left = self.left[parents]
        slot_by_node[self.nodes[self.is_heir]] = np.flatnonzero(self.is_heir)
        return np.where(
            left == parents,
            NULL_INDEX,
            np.maximum(slot_by_node[left], slot_by_node[left + 1]),
        )


def siblings(nodes: np.ndarray) -> np.ndarray:
    """Return each node's sibling ID. Left children have odd IDs, and the root maps to itself."""
    return np.where(nodes % 2, nodes + 1, nodes - 1).clip(0)


def _iter_slices(n: int, size: int = 2 * BLOCK_ROWS) -> Iterator[slice]:
    """Yield row slices small enough for their temporary arrays to fit in the CPU cache."""
    return (slice(start, start + size) for start in range(0, n, size))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _row(**fields: int | np.ndarray) -> pa.RecordBatch:
    """Build a single-row record batch, serializing array fields to bytes."""
    columns = {
        k: [v.tobytes() if isinstance(v, np.ndarray) else v] for k, v in fields.items()
    }
    return pa.record_batch(columns)


def _build_histogram_row(
    number: int, turn: int, slots: np.ndarray, cells: np.ndarray, labels: np.ndarray
) -> pa.RecordBatch:
    """Encode histogram cells, indexed by feature position, slot and bin, as one sparse row."""
    non_empty = cells.real > 0
    sums = pick(cells.ravel(), np.flatnonzero(non_empty))
    return _row(
        level=number,
        turn=turn,
        n_turns=len(cells),
        slots=slots,
        filled=np.packbits(non_empty),
        counts=sums.real.astype(np.uint32),
        totals=sums.imag,
        labels=labels,
    )


def _valid_cut_mask(n_left: np.ndarray, rules: SplitRules) -> np.ndarray:
    """Return whether each cut meets the minimum leaf size, given cumulative bin counts."""
    return np.minimum(n_left, n_left[..., -1:] - n_left) >= max(rules.min_leaf, 1)


def _quantise_gains(gains: np.ndarray) -> np.ndarray:
    """Round gains to ten digits, as sortable integers, so summation order cannot affect ranking."""
    return (np.ascontiguousarray(gains).view(np.int64) + 2**19) >> 20


class _Arrivals(NamedTuple):
    """The sampled `rows` of a block that reach an open node, each with that node's `slot`."""

    block: dict
    rows: np.ndarray
    slot: np.ndarray
    draws: np.ndarray

    def at(self, slot_mask: np.ndarray) -> "_Arrivals":
        """Filter to the rows whose slot is selected by `slot_mask`."""
        indices = np.flatnonzero(pick(slot_mask, self.slot))
        return _Arrivals(self.block, *(pick(column, indices) for column in self[1:]))

    def among(self, slot_mask: np.ndarray) -> "_Arrivals":
        """Filter like `at`, then renumber the selected slots from zero."""
        filtered = self.at(slot_mask)
        return filtered._replace(
            slot=np.flatnonzero(slot_mask).searchsorted(filtered.slot)
        )


def _update_label_extremes(
    extremes: np.ndarray, routed_blocks: Iterable[_Arrivals], reducer: np.ufunc
) -> None:
    """Update each slot's minimum or maximum label in place.

    If blocks are sorted by label, the first block to reach a slot determines its final value.
    """
    for routed in routed_blocks:
        needs_update = reducer(extremes, reducer(*routed.block["extremes"])) != extremes
        if needs_update.any():
            block, rows, slot, _ = routed.at(needs_update)
            reducer.at(extremes, slot.astype(np.intp), pick(block["label"], rows))


class _Shard:
    """One task's binned rows, stored in blocks whose `bins` matrix has one row per feature.

    Arrays with wide dtypes only ever cover one block, so they fit in the CPU cache.
    """

    def __init__(
        self, blocks: Sequence[dict], n_features: int, n_bins: int, n_trees: int = 1
    ) -> None:
        self.n_features, self.n_bins = n_features, n_bins
        # Precomputing split conditions for more levels only pays off if many trees reuse them.
        self._crown_depth = min(max(n_trees.bit_length(), 4), 6)
        self.blocks = [
            {name: np.frombuffer(block[name], dtype) for name, dtype in _SAMPLE_FIELDS}
            | {"bins": np.frombuffer(block["bins"], "u1").reshape(n_features, -1)}
            for block in blocks
        ]
        for block in self.blocks:
            block["answers"] = allocate_condition_bits(
                MAX_SPLIT_CONDITIONS, len(block["key"])
            )
            block["extremes"] = block["label"].min(), block["label"].max()
        self._answered: dict[tuple[int, int], int] = {}

    def tallies(self, number: int, level: TreeLevel) -> Iterator[pa.RecordBatch]:
        """Yield a level's sparse partial histograms, a few features at a time.

        A node moves on to the next feature subset while it has no valid split in this shard. A
        split that is invalid globally is also invalid in each shard, so every shard aggregates the
        subset that is eventually chosen.
        """
        n_features = self.n_features
        subset_size = level.rules.n_offered
        routed_blocks, labels = self._arrivals(level)
        feature_order = level.turns(level.nodes, n_features)
        slots = np.arange(len(level.nodes))
        pending = (labels[0] <= labels[1]) | level.inherits
        for start in range(0, n_features, subset_size):
            if not pending.any():
                return
            if not pending.all():
                routed_blocks = [
                    filtered
                    for routed in routed_blocks
                    if len((filtered := routed.among(pending)).rows)
                ]
                slots = slots[pending]
            pending, end = np.ones(len(slots), bool), min(
                start + subset_size, n_features
            )
            for offset in range(start, end, _TURNS_PER_BATCH):
                candidates = feature_order[
                    slots, offset : min(offset + _TURNS_PER_BATCH, end)
                ]
                cells = self._histograms(routed_blocks, candidates)
                if end < n_features:
                    pending &= ~_valid_cut_mask(
                        cells.real.cumsum(axis=2), level.rules
                    ).any(axis=(0, 2))
                yield _build_histogram_row(
                    number,
                    offset,
                    slots,
                    cells,
                    labels[:, slots[:0] if offset else slots],
                )

    def _ask(
        self, level: TreeLevel, top_levels: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Return the `answers` index of each node's split condition, cached for later trees."""
        conditions = [
            list(zip(level.feature[ids].tolist(), level.cut[ids].tolist()))
            for ids in top_levels
        ]
        distinct = set().union(*conditions)
        if len(distinct | self._answered.keys()) > MAX_SPLIT_CONDITIONS:
            self._answered.clear()
        for feature, uncached in groupby(
            sorted(distinct - self._answered.keys()), itemgetter(0)
        ):
            start, cuts = len(self._answered), np.array(
                [cut for _, cut in uncached], np.uint8
            )
            self._answered |= {
                (feature, cut): i for i, cut in enumerate(cuts.tolist(), start)
            }
            for block in self.blocks:
                note_answers(
                    block["answers"], start, block["bins"][feature] > cuts[:, None]
                )
        return [
            np.array([self._answered[condition] for condition in group])
            for group in conditions
        ]

    def _arrivals(self, level: TreeLevel) -> tuple[list[_Arrivals], np.ndarray]:
        """Return the sampled rows to aggregate, in compact dtypes, and each slot's label range."""
        left = level.left.astype(np.intp)
        n_slots = len(level.nodes)
        # An extra sentinel slot collects the rows that end at a closed node.
        slot_by_node = np.full(len(left), n_slots, np.min_scalar_type(n_slots))
        slot_by_node[level.nodes] = np.arange(n_slots)
        labels = np.repeat([[np.inf], [-np.inf]], n_slots, axis=1)
        *top_levels, frontier = get_top_levels(
            left, min(level.depth, self._crown_depth)
        )
        condition_idx, feature, routed_blocks = (
            self._ask(level, top_levels),
            level.feature.astype(np.intp),
            [],
        )
        for block in self.blocks:
            counts = level.draws(block)
            flat_bins = block["bins"].ravel()
            rows = np.flatnonzero(counts > 0)
            feature_offsets = feature * len(counts)
            frontier_idx = pick(
                traverse_top_levels(block["answers"], condition_idx, len(counts)), rows
            )
            if level.depth == len(top_levels):
                slot = pick(slot_by_node[frontier], frontier_idx)
            else:
                node_idx = pick(frontier, frontier_idx)
                for _ in range(level.depth - len(top_levels)):
                    flat_idx = pick(feature_offsets, node_idx)
                    flat_idx += rows
                    goes_right = pick(flat_bins, flat_idx) > pick(level.cut, node_idx)
                    node_idx = pick(left, node_idx)
                    node_idx += goes_right
                slot = pick(slot_by_node, node_idx)
            columns = (
                rows.astype(np.min_scalar_type(len(counts))),
                slot,
                pick(counts, rows),
            )
            if not (is_open := slot != n_slots).all():
                columns = [column[is_open] for column in columns]
            routed_blocks.append(_Arrivals(block, *columns))
        _update_label_extremes(labels[0], routed_blocks, np.minimum)
        _update_label_extremes(labels[1], reversed(routed_blocks), np.maximum)
        if level.is_heir.any():
            routed_blocks = [routed.at(~level.is_heir) for routed in routed_blocks]
        return routed_blocks, labels

    def _histograms(
        self, routed_blocks: Sequence[_Arrivals], candidates: np.ndarray
    ) -> np.ndarray:
        """Sum weights by feature position, slot and bin for each slot's candidate features.

        Weights are complex, so one addition updates both the count (real) and the label sum
        (imaginary). With few slots, features are paired in a joint histogram and recovered as its
        marginals.
        """
        features = np.ascontiguousarray(candidates.T)
        same_features = (candidates == candidates[0]).all()
        n_rows = sum(len(routed.rows) for routed in routed_blocks)
        n_bins = self.n_bins
        group_size = 2 if n_rows >= _ROWS_PER_CELL * len(candidates) * n_bins**2 else 1
        groups = [
            features[start : start + group_size]
            for start in range(0, len(features), group_size)
        ]
        histograms = [
            np.zeros((len(candidates), *[n_bins] * len(group)), complex)
            for group in groups
        ]
        cell_dtype = np.min_scalar_type(histograms[0].size)
        for block, rows, slot, counts in routed_blocks:
            bins = block["bins"]
            compact_slot = slot.astype(cell_dtype)
            rows = rows.astype(np.intp)
            slot = slot.astype(np.intp)
            weights = np.empty(len(rows), complex)
            float_counts = counts.astype(float)
            weights.real = float_counts
            np.multiply(float_counts, pick(block["label"], rows), out=weights.imag)
            for hist, group in zip(histograms, groups):
                cell_idx = compact_slot
                for feature_by_slot in group:
                    cell_idx = cell_idx * n_bins
                    if same_features:
                        cell_idx += pick(bins[feature_by_slot[0]], rows)
                    else:
                        flat_idx = pick(feature_by_slot * bins.shape[1], slot)
                        flat_idx += rows
                        cell_idx += pick(bins.ravel(), flat_idx)
                np.add.at(hist.ravel(), cell_idx.astype(np.intp), weights)
        marginals = (
            [hist] if hist.ndim == 2 else [hist.sum(2), hist.sum(1)]
            for hist in histograms
        )
        return np.array(
            [cells for group_marginals in marginals for cells in group_marginals]
        )


def _best_splits(
    level: TreeLevel, histogram_rows: Iterable[dict], edges: np.ndarray
) -> tuple[np.ndarray, list[pa.RecordBatch]]:
    """Merge all shards' histograms, sorted by `turn`, into a `SPLIT_DTYPE` record per open node.

    With histogram subtraction, the input also includes the previous level's merged histograms
    (flagged `summed`), and this level's are returned. Their slots are node IDs.
    """
    derived_slots = np.flatnonzero(level.is_heir)
    merged_rows = []
    sibling_slots = level.nodes.searchsorted(siblings(level.nodes[derived_slots]))
    (n_features, n_bins), best = edges.shape, init_splits(len(level.nodes))
    feature_order = level.turns(level.nodes, n_features)
    for (offset, batch_size), batch_rows in groupby(
        histogram_rows, itemgetter("turn", "n_turns")
    ):
        subset_idx = offset // level.rules.n_offered
        pending = np.flatnonzero(best["offer"] >= subset_idx)
        # An extra index absorbs nodes split by an earlier subset and parents with no derived child.
        idx_by_slot = np.full(len(best) + 1, len(pending))
        idx_by_slot[pending] = np.arange(len(pending))
        cells = np.zeros((len(pending) + 1, batch_size, n_bins), complex)
        for row in batch_rows:
            slots = np.frombuffer(row["slots"], np.intp)
            if row["summed"]:
                slots = level.heirs_of(slots)
            starts = (
                idx_by_slot[slots] * batch_size + np.arange(batch_size)[:, None]
            ).ravel() * n_bins
            cell_idx = np.flatnonzero(
                np.unpackbits(np.frombuffer(row["filled"], "u1")).view(bool)
            )
            cell_idx += pick(
                starts - np.arange(len(starts)) * n_bins, cell_idx // n_bins
            )
            sums = np.frombuffer(row["counts"], np.uint32) + 1j * np.frombuffer(
                row["totals"]
            )
            np.add.at(cells.ravel(), cell_idx, sums)
            if row["labels"]:
                min_labels, max_labels = np.frombuffer(row["labels"]).reshape(2, -1)
                best["least_label"][slots] = np.minimum(
                    best["least_label"][slots], min_labels
                )
                best["most_label"][slots] = np.maximum(
                    best["most_label"][slots], max_labels
                )
        if not len(pending):
            continue
        if level.inherits:
            remainder = cells[derived_slots] - cells[sibling_slots]
            cells[derived_slots] = np.where(remainder.real > 0, remainder, 0)
            if level.depth + 1 != level.rules.depth:
                by_feature = cells[:-1].swapaxes(0, 1).copy()
                merged_rows.append(
                    _build_histogram_row(
                        row["level"], offset, level.nodes, by_feature, np.empty(0)
                    )
                )

        left = cells[:-1].cumsum(axis=2)
        right = left[..., -1:] - left
        if offset == 0:
            best["n"], best["total"] = left[:, 0, -1].real, left[:, 0, -1].imag
        mean_diff = left.imag / left.real.clip(1) - right.imag / right.real.clip(1)
        gains = (
            mean_diff * mean_diff * left.real * right.real / left[..., -1:].real.clip(1)
        )
        gains = np.where(_valid_cut_mask(left.real, level.rules), gains, -1)
        feature_pos, cut = np.divmod(
            _quantise_gains(gains).reshape(len(gains), -1).argmax(axis=1), n_bins
        )
        idx = np.arange(len(pending))
        splits = best[pending]
        gain = gains[idx, feature_pos, cut]
        left_sums = left[idx, feature_pos, cut]
        has_higher_gain = _quantise_gains(gain) > _quantise_gains(splits["gain"])
        is_better = (gain >= 0) & ((splits["offer"] > subset_idx) | has_higher_gain)
        # Move the cut to the middle of any empty bins that follow it.
        cut += (
            (left[idx, feature_pos].real == left_sums.real[:, None]).sum(axis=1) - 1
        ) // 2
        splits["offer"], splits["feature"] = (
            subset_idx,
            feature_order[pending, offset + feature_pos],
        )
        splits["cut"], splits["threshold"], splits["gain"] = (
            cut,
            edges[splits["feature"], cut],
            gain,
        )
        splits["n_left"], splits["total_left"] = left_sums.real, left_sums.imag
        best[pending[is_better]] = splits[is_better]
    return best, merged_rows


class BinnedShards:
    """Binned samples, partitioned into shards and cached until `close` is called.

    With fewer shards than cores, each shard is replicated and the trees are divided among replicas.
    """

    def __init__(self, samples: Samples, n_bins: int) -> None:
        n_features = len(samples.features)
        edges = samples.bin_edges(n_bins)
        record_dtype = np.dtype([*_SAMPLE_FIELDS, ("bins", "u1", (n_features,))])
        self._spark = samples.table.sparkSession
        self._cores = self._spark.sparkContext.defaultParallelism
        self._edges = np.array(
            [np.pad(cuts, (0, n_bins - len(cuts))) for cuts in edges]
        )
        min_shards = math.ceil(samples.n_rows * record_dtype.itemsize / _SHARD_BYTES)
        self._n_copies = n_replicas = max(self._cores // min_shards, 1)
        n_shards = math.ceil(min_shards / self._cores) * self._cores // n_replicas

        @with_buffered_input
        def bin_and_shard(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_sample_blocks(batches, n_features):
                rows, shard = (
                    np.empty(len(block), record_dtype),
                    block["key"] % n_shards,
                )
                for name, _ in _SAMPLE_FIELDS:
                    rows[name] = block[name]
                rows["bins"], order = bin_features(
                    block["values"], edges
                ), shard.argsort(kind="stable")
                shards, starts = np.unique(shard[order], return_index=True)
                chunks = [
                    chunk.tobytes() for chunk in np.split(pick(rows, order), starts[1:])
                ]
                yield pa.record_batch({"task": shards * n_replicas, "records": chunks})

        def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            data, replica = bytearray(), 0
            for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
                data += chunk["records"]
                replica = chunk["task"] % n_replicas
            rows = np.frombuffer(data, record_dtype)
            # Rows with similar labels reach similar nodes, so sorted blocks touch few cells.
            order = rows["label"].argsort()
            for block in (
                pick(rows, order[row_slice]) for row_slice in _iter_slices(len(rows))
            ):
                yield _row(
                    copy=replica, **{name: block[name].T for name in record_dtype.names}
                )

        chunks_df = samples.table.mapInArrow(
            bin_and_shard, "task bigint, records binary"
        )
        task_ids = sequence("task", col("task") + n_replicas - 1)
        chunks_df = chunks_df.withColumn("task", explode(task_ids))
        partitioned_df = chunks_df.repartitionById(
            n_shards * n_replicas, col("task").cast("int")
        )
        self._table = partitioned_df.mapInArrow(build_blocks, _BLOCK_SCHEMA).persist()
        self._relay = IterationCheckpointer()
        self._summed = None

    def close(self) -> None:
        """Unpersist the cached shards and release the checkpointed histograms."""
        self._table.unpersist()
        self._relay.close()

    def best_splits(self, levels: Mapping[int, TreeLevel]) -> dict[int, np.ndarray]:
        """Return a `SPLIT_DTYPE` record per open node of each level, keyed by tree index."""
        edges = self._edges
        n_replicas = self._n_copies
        levels_bc = broadcast_object(self._spark, levels)

        def build_histograms(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if blocks := list(_iter_rows(batches)):
                tree_indices = list(levels_bc.value)[blocks[0]["copy"] :: n_replicas]
                shard = _Shard(blocks, *edges.shape, len(tree_indices))
                for tree_idx in tree_indices:
                    yield from shard.tallies(tree_idx, levels_bc.value[tree_idx])

        @with_buffered_input
        def select_splits(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree_idx, histogram_rows in groupby(
                _iter_rows(batches), itemgetter("level")
            ):
                best, merged_rows = _best_splits(
                    levels_bc.value[tree_idx], histogram_rows, edges
                )
                yield from (
                    row.append_column("splits", pa.array([b""])) for row in merged_rows
                )
                empty_row = _build_histogram_row(
                    tree_idx, NULL_INDEX, *np.empty((3, 0))
                )
                yield empty_row.append_column("splits", pa.array([best.tobytes()]))

        histograms_df = self._table.mapInArrow(
            build_histograms, _HISTOGRAM_SCHEMA
        ).withColumn("summed", lit(False))
        if subtraction_trees := [
            tree_idx for tree_idx, level in levels.items() if level.is_heir.any()
        ]:
            parents_df = self._summed.where(col("level").isin(subtraction_trees))
            histograms_df = histograms_df.unionByName(
                parents_df.withColumn("summed", lit(True))
            )
        partition_id = array_position(lit(np.array(list(levels))), col("level")).cast(
            "int"
        )
        results_df = (
            histograms_df.repartitionById(min(len(levels), self._cores), partition_id)
            .sortWithinPartitions("level", "turn")
            .mapInArrow(select_splits, f"{_HISTOGRAM_SCHEMA}, splits binary")
        )
        splits_by_tree = {
            tree_idx: init_splits(len(level.nodes))
            for tree_idx, level in levels.items()
        }
        with small_arrow_batches(self._spark):
            if any(level.inherits for level in levels.values()):
                results_df = self._relay.store(results_df)
                self._summed = results_df.where(col("turn") != NULL_INDEX).drop(
                    "splits"
                )
            for row in (
                results_df.where(col("turn") == NULL_INDEX)
                .select("level", "splits")
                .collect()
            ):
                splits_by_tree[row.level] = np.frombuffer(row.splits, SPLIT_DTYPE)
        levels_bc.unpersist()
        return splits_by_tree
