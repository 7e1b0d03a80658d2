"""Bit-parallel traversal of the top levels of a tree, with 64 rows per machine word.

The top levels of a forest use few distinct split conditions, so each is evaluated once per batch
and stored as one bit per row. A node's rows are then derived from its parent's with a bitwise AND.
"""

from collections.abc import Sequence

import numpy as np

# Deeper levels have so many nodes that a per-row lookup is cheaper.
TOP_LEVELS = 8
# The bitmaps for this many conditions take 128 bytes per row.
MAX_SPLIT_CONDITIONS = 1024


def get_top_levels(left: np.ndarray, n_levels: int) -> list[np.ndarray]:
    """Return the node indices at each depth from 0 to `n_levels`.

    A terminal node is its own `left` and right child. In a level of size n, the children of
    position i are at positions i and n + i of the next level.
    """
    levels = [np.zeros(1, np.intp)]
    for _ in range(n_levels):
        children = left[levels[-1]].astype(np.intp)
        levels.append(np.concatenate([children, children + (children != levels[-1])]))
    return levels


def allocate_condition_bits(n_conditions: int, n_rows: int) -> np.ndarray:
    """Allocate a zeroed bitmap with one bit per split condition and row."""
    return np.zeros((n_conditions, -(-n_rows // 64)), np.uint64)


def note_answers(answers: np.ndarray, first: int, goes_right: np.ndarray) -> None:
    """Pack `goes_right` into the `answers` bitmap, starting at condition index `first`."""
    bits = np.packbits(goes_right, axis=1)
    answers.view(np.uint8)[first : first + len(bits), : bits.shape[1]] = bits


def traverse_top_levels(
    answers: np.ndarray, level_conditions: Sequence[np.ndarray], n_rows: int
) -> np.ndarray:
    """Return each row's position in the last level from `get_top_levels`.

    `level_conditions` holds the split condition indices for each level above it.
    """
    if not level_conditions:
        return np.zeros(n_rows, np.uint8)
    node_masks = np.empty((2 ** len(level_conditions), answers.shape[1]), np.uint64)
    went_right = np.empty((len(level_conditions), answers.shape[1]), np.uint64)
    node_masks[0] = ~np.uint64(0)
    for depth, condition_ids in enumerate(level_conditions):
        left = node_masks[: 2**depth]
        right = node_masks[2**depth : 2 ** (depth + 1)]
        answers.take(condition_ids, axis=0, out=right, mode="wrap")
        right &= left
        np.bitwise_or.reduce(right, axis=0, out=went_right[depth])
        if depth + 1 < len(level_conditions):
            left ^= right
    # Unpack to one byte per row and level, then shift each branch decision to its level's bit.
    branch_bits = np.unpackbits(went_right.view(np.uint8), axis=1).view(np.uint64)
    branch_bits <<= np.arange(len(level_conditions), dtype=np.uint64)[:, None]
    return np.bitwise_or.reduce(branch_bits, axis=0).view(np.uint8)[:n_rows]
