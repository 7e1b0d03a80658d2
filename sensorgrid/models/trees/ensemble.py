"""Mean prediction of an in-memory tree ensemble that is broadcast to every task."""

from collections.abc import Sequence

import numpy as np

from sensorgrid.models.trees.crowns import (
    TOP_LEVELS,
    MAX_SPLIT_CONDITIONS,
    get_top_levels,
    allocate_condition_bits,
    note_answers,
    traverse_top_levels,
)
from sensorgrid.models.trees.nodes import LEVELS_PER_STEP, TreeTraverser, pick


class Ensemble:
    """A tree ensemble that evaluates the split conditions of its top levels once for all trees.

    Uses as many top levels as fit within `MAX_SPLIT_CONDITIONS` distinct conditions.
    """

    def __init__(self, trees: Sequence[np.ndarray]) -> None:
        traversers = [TreeTraverser(nodes) for nodes in trees]
        # Encode conditions as complex numbers so that they sort by feature, then by threshold.
        conditions = [
            np.c_[traverser.feature, traverser.threshold].view(complex)
            for traverser in traversers
        ]
        top_levels = [
            get_top_levels(traverser.left, TOP_LEVELS) for traverser in traversers
        ]
        for n_levels in range(TOP_LEVELS, 0, -1):
            top_conditions = [
                [conds[node_ids, 0] for node_ids in levels[:n_levels]]
                for conds, levels in zip(conditions, top_levels)
            ]
            distinct = np.unique(
                np.concatenate([level for conds in top_conditions for level in conds])
            )
            if len(distinct) <= MAX_SPLIT_CONDITIONS:
                break
        features, offsets = np.unique(distinct.real.astype(np.intp), return_index=True)
        self._questions = list(
            zip(features, offsets, np.split(distinct.imag.copy(), offsets[1:]))
        )
        self._trees = [
            (
                traverser,
                [distinct.searchsorted(level) for level in conds],
                levels[n_levels],
            )
            for traverser, conds, levels in zip(traversers, top_conditions, top_levels)
        ]
        self._n_lower_levels = (
            max(int(nodes["depth"].max()) for nodes in trees) - n_levels
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return the mean leaf value across trees for each row of a feature matrix."""
        columns = np.ascontiguousarray(values.T)
        row_ids = np.arange(len(values))
        condition_bits = allocate_condition_bits(
            sum(len(thresholds) for *_, thresholds in self._questions), len(row_ids)
        )
        for feature, offset, thresholds in self._questions:
            note_answers(
                condition_bits, offset, columns[feature] >= thresholds[:, None]
            )
        total = np.zeros(len(row_ids))
        for traverser, level_conditions, frontier in self._trees:
            node_ids = pick(
                frontier,
                traverse_top_levels(condition_bits, level_conditions, len(row_ids)),
            )
            if self._n_lower_levels > LEVELS_PER_STEP:
                node_ids = traverser.ends(values, node_ids)
            else:
                column_offsets = traverser.feature * len(row_ids)
                for _ in range(self._n_lower_levels):
                    flat_indices = pick(column_offsets, node_ids)
                    flat_indices += row_ids
                    goes_right = pick(columns.ravel(), flat_indices) >= pick(
                        traverser.threshold, node_ids
                    )
                    node_ids = pick(traverser.left, node_ids)
                    node_ids += goes_right
            total += pick(traverser.value, node_ids)
        return total / len(self._trees)
