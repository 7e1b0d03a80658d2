"""Tree node schema, conversion between Arrow and NumPy, and vectorized tree traversal."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

NULL_INDEX = -1

# Node 0 is the root. Samples whose `feature` is below `threshold` go to `left`, and all others to
# `left + 1`; a leaf's feature is NULL_INDEX. `value` is the mean label of the node's `n_draws`
# bootstrap samples, and `gain` is the split's reduction in squared error. `part` is the root ID of
# the subtree, trained in a single task, that contains the node, or NULL_INDEX above the subtrees.
NODE_DTYPE = np.dtype(
    [
        *(("tree", "i4"), ("node", "i8"), ("part", "i8"), ("depth", "i4")),
        *(("feature", "i4"), ("threshold", "f8"), ("left", "i8")),
        *(("value", "f8"), ("n_draws", "i8"), ("gain", "f8")),
    ]
)

# Subtree roots and all nodes above them have IDs below this limit. The other nodes of subtree p
# are numbered from (p + 1) * MAX_TOP_NODES.
MAX_TOP_NODES = 2**32

LEVELS_PER_STEP = 6


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Take elements or rows at in-range indices; skipping the bounds check is twice as fast."""
    return values.take(places, axis=0, mode="wrap")


def make_leaves(n: int) -> np.ndarray:
    """Return `n` nodes initialized as leaves."""
    nodes = np.zeros(n, NODE_DTYPE)
    nodes["feature"] = nodes["left"] = nodes["part"] = NULL_INDEX
    return nodes


def to_arrow(nodes: np.ndarray) -> pa.RecordBatch:
    """Convert a node array to a record batch matching `NODE_SCHEMA`."""
    return pa.record_batch(
        {name: np.ascontiguousarray(nodes[name]) for name in NODE_DTYPE.names}
    )


NODE_SCHEMA = from_arrow_schema(to_arrow(make_leaves(0)).schema)


def group_nodes_by(table: pa.Table, *columns: str) -> list[np.ndarray]:
    """Group `NODE_SCHEMA` rows into one array per tree or subtree, each sorted by node ID.

    Columns missing from the table are filled with 0.
    """
    table = table.sort_by([(name, "ascending") for name in (*columns, "node")])
    nodes = np.zeros(table.num_rows, NODE_DTYPE)
    for name in set(NODE_DTYPE.names).intersection(table.column_names):
        nodes[name] = table[name].to_numpy()
    is_boundary = np.any([np.diff(nodes[name]) != 0 for name in columns], axis=0)
    return np.split(nodes, np.flatnonzero(is_boundary) + 1) if len(nodes) else []


class TreeTraverser:
    """Routes samples from the first of a sorted array of nodes down to its terminal nodes."""

    def __init__(self, nodes: np.ndarray) -> None:
        is_internal = (nodes["feature"] != NULL_INDEX) & (
            nodes["left"] <= nodes["node"][-1]
        )
        # Terminal nodes point to themselves, so samples can advance several levels between checks.
        self.left = np.arange(len(nodes))
        self.left[is_internal] = nodes["node"].searchsorted(nodes["left"][is_internal])
        self.threshold = np.where(is_internal, nodes["threshold"], np.inf)
        self.feature = np.where(is_internal, nodes["feature"], 0).astype(np.intp)
        self.value = nodes["value"].copy()

    def ends(self, values: np.ndarray, start: np.ndarray | int = 0) -> np.ndarray:
        """Return the terminal node index for each feature matrix row, traversing from `start`."""
        flat_values = values.ravel()
        terminal_idx = np.full(len(values), start, np.intp)
        rows = np.arange(len(values))
        node_idx = terminal_idx.copy()
        while (active := pick(self.left, node_idx) != node_idx).any():
            rows, node_idx = rows[active], node_idx[active]
            offsets = rows * values.shape[1]
            for _ in range(LEVELS_PER_STEP):
                goes_right = pick(
                    flat_values, offsets + pick(self.feature, node_idx)
                ) >= pick(self.threshold, node_idx)
                node_idx = pick(self.left, node_idx) + goes_right
            terminal_idx[rows] = node_idx
        return terminal_idx

    def ways_to(self, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the terminal nodes at indices `ends` and all of their ancestors."""
        on_path = np.zeros(len(self.left), bool)
        is_internal = self.left != np.arange(len(self.left))
        on_path[ends], left = True, self.left[is_internal]
        while (
            (is_ancestor := on_path[left] | on_path[left + 1]) != on_path[is_internal]
        ).any():
            on_path[is_internal] = is_ancestor
        return on_path

    def arrivals(
        self, columns: np.ndarray, rows: np.ndarray, on_path: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (node index, rows) for each terminal node in a `ways_to` mask that `rows` reach.

        `columns` has one row of values per feature. Samples that leave the paths are dropped.
        """
        stack = [(0, rows)] if on_path[0] and len(rows) else []
        while stack:
            node_idx, rows = stack.pop()
            if (left := self.left[node_idx]) == node_idx:
                yield node_idx, rows
                continue
            goes_right = (
                pick(columns[self.feature[node_idx]], rows) >= self.threshold[node_idx]
            )
            for child, mask in ((left, ~goes_right), (left + 1, goes_right)):
                if on_path[child] and len(indices := mask.nonzero()[0]):
                    stack.append((child, pick(rows, indices)))

    def estimates(self, values: np.ndarray) -> np.ndarray:
        """Predict each row of a feature matrix as the value of the terminal node it reaches."""
        return pick(self.value, self.ends(values))
