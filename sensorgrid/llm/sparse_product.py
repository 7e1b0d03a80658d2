"""Multiply two small sparse binary matrices to compute one tile of a blocked matrix product."""

from collections.abc import Sequence

import numpy as np

from sensorgrid.llm.words import sizes_to_offsets, concat_ranges

# One scatter-add costs about as much as this many multiply-adds in a dense matrix product.
_SCATTER_COST = 256
_CELLS_AT_ONCE = 2**21

Entries = tuple[np.ndarray, np.ndarray]


def overlap_counts(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the values shared by each pair of `left` and `right` rows.

    Values must be unique within a row. Frequent columns are multiplied as dense panels, and the
    rest are accumulated entry by entry.
    """
    overlaps = np.zeros((len(left), len(right)), np.int64)
    values, columns = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    rows = [
        np.repeat(np.arange(len(side)), [len(row) for row in side])
        for side in (left, right)
    ]
    sides = list(zip(rows, np.split(columns, [len(rows[0])])))
    pair_counts = np.multiply(
        *(np.bincount(col_idx, minlength=len(values)) for _, col_idx in sides)
    )
    is_dense = pair_counts * _SCATTER_COST > overlaps.size
    for mask, add_overlaps in (
        (is_dense, _add_dense_overlaps),
        (~is_dense & (pair_counts > 0), _add_sparse_overlaps),
    ):
        if mask.any():
            col_map = np.cumsum(mask) - 1
            entries = [
                (row_idx[mask[col_idx]], col_map[col_idx[mask[col_idx]]])
                for row_idx, col_idx in sides
            ]
            add_overlaps(overlaps, *entries, col_map[-1] + 1)
    return overlaps


def _add_dense_overlaps(
    overlaps: np.ndarray, left: Entries, right: Entries, n_columns: int
) -> None:
    width = min(n_columns, max(1, _CELLS_AT_ONCE // max(overlaps.shape)))
    for start in range(0, n_columns, width):
        panels = [np.zeros((n_rows, width), np.float32) for n_rows in overlaps.shape]
        for panel, (rows, columns) in zip(panels, (left, right)):
            in_panel = (columns >= start) & (columns < start + width)
            panel[rows[in_panel], columns[in_panel] - start] = 1
        overlaps += (panels[0] @ panels[1].T).astype(np.int64)


def _add_sparse_overlaps(
    overlaps: np.ndarray, left: Entries, right: Entries, n_columns: int
) -> None:
    rows_by_column = right[0][np.argsort(right[1])]
    col_counts = np.bincount(right[1], minlength=n_columns)
    col_offsets = sizes_to_offsets(col_counts)
    batch_size = max(1, _CELLS_AT_ONCE // col_counts.max())
    for start in range(0, len(left[0]), batch_size):
        rows, columns = (indices[start : start + batch_size] for indices in left)
        right_rows = rows_by_column[
            concat_ranges(col_offsets[columns], col_counts[columns])
        ]
        flat_idx = np.repeat(rows, col_counts[columns]) * overlaps.shape[1] + right_rows
        overlaps += np.bincount(flat_idx, minlength=overlaps.size).reshape(
            overlaps.shape
        )
