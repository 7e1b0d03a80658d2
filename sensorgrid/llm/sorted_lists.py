"""Top-k inner products by no-random-access aggregation (Fagin, Lotem and Naor, 2001)."""

from dataclasses import dataclass

import numpy as np

# Maximum fraction of the total sum of squares left unread after each round but the last. With
# larger fractions, the score bounds of nearly all rows overlap and nothing can be pruned.
_UNREAD_FRACTIONS = (1e-3, 1e-4)
# Switch from dense matrices to per-pair bounds once only this fraction of the pairs remains.
_SPARSE_PAIR_FRACTION = 0.02


@dataclass(frozen=True)
class _ScanBatch:
    """The entries read in one round, by row and dimension, and upper bounds on unread entries."""

    read: np.ndarray
    unread_limit: np.ndarray
    unread_length: np.ndarray


class SortedLists:
    """An index of integer vectors with one list per dimension, sorted by descending magnitude.

    The lists are scanned in lockstep. An unread entry is no larger in magnitude than the last one
    read from its list, which gives lower and upper bounds on each score for weights of either sign.
    While most pairs are still candidates, the Cauchy-Schwarz bound is used instead because it needs
    no matrix product: the query's norm times the norm of the row's unread entries.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Build the index. The dtype of `vectors` must represent every partial score exactly."""
        id_order = np.argsort(ids, kind="stable")
        self.ids = ids[id_order]
        vectors = vectors[id_order]
        sorted_rows = np.argsort(-np.abs(vectors), axis=0)
        dimensions = np.arange(vectors.shape[1])
        unread_mask = np.ones_like(vectors)
        depths = _scan_depths(vectors[sorted_rows, dimensions])
        # Allow for rounding when a partial score exceeds floating-point precision.
        margin = _norm_upper_bounds(vectors) * 2.0**-48
        self._stretches = []
        for rows in np.split(sorted_rows, depths[:-1]):
            entries = np.zeros_like(vectors)
            entries[rows, dimensions] = vectors[rows, dimensions]
            unread_mask[rows, dimensions] = 0
            limit = unread_mask * np.abs(vectors[rows[-1], dimensions])
            self._stretches.append(
                _ScanBatch(
                    entries, limit, _norm_upper_bounds(unread_mask * vectors) + margin
                )
            )

    def top(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query index, row id and score of each query's top `k`, excluding its own id."""
        batches = iter(self._stretches)
        weights = np.abs(queries)
        query_norms = _norm_upper_bounds(queries)
        is_candidate = query_ids[:, None] != self.ids
        scores = np.zeros(is_candidate.shape, queries.dtype)
        for batch in batches:
            scores += queries @ batch.read.T
            slack = np.outer(query_norms, batch.unread_length)
            if len(self.ids) > k:
                lower_bounds = scores - slack
                lower_bounds[~is_candidate] = lower_bounds.min()
                lower_bounds.partition(-k, axis=1)
                is_candidate &= scores + slack >= lower_bounds[:, -k, None]
            if np.count_nonzero(
                is_candidate
            ) <= _SPARSE_PAIR_FRACTION * is_candidate.size + k * len(queries):
                break

        query_idx, row_idx = np.nonzero(is_candidate)
        scores = scores[is_candidate]
        for batch in batches:
            scores += np.einsum("ij,ij->i", queries[query_idx], batch.read[row_idx])
            # Once no query has more than k candidates, later batches only complete their scores.
            if np.bincount(query_idx).max(initial=0) > k:
                slack = np.einsum(
                    "ij,ij->i", weights[query_idx], batch.unread_limit[row_idx]
                )
                is_candidate = scores + slack >= _kth_largest(
                    query_idx, scores - slack, k
                )
                query_idx = query_idx[is_candidate]
                row_idx = row_idx[is_candidate]
                scores = scores[is_candidate]
        order = np.lexsort((row_idx, -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return (
            query_idx[top_k],
            self.ids[row_idx[top_k]],
            scores[top_k].astype(np.int64),
        )


def _scan_depths(sorted_values: np.ndarray) -> list[int]:
    """Return the scan depth after each round, given one sorted list per column."""
    cumulative_squares = np.cumsum(np.square(sorted_values.astype(float)).sum(axis=1))
    depths = (
        np.searchsorted(
            cumulative_squares,
            cumulative_squares[-1] * (1 - np.array(_UNREAD_FRACTIONS)),
        )
        + 1
    )
    return sorted({*depths.tolist(), len(sorted_values)})


def _norm_upper_bounds(rows: np.ndarray) -> np.ndarray:
    """Return L2 norms, inflated to cover the rounding error in a product of two norms."""
    norms = np.linalg.norm(rows.astype(float), axis=1) * (1 + 2.0**-20)
    return norms.astype(np.float32 if rows.dtype == np.float32 else float)


def _kth_largest(groups: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th largest value in each element's group; `groups` must be sorted.

    Groups with fewer than `k` elements use their minimum.
    """
    starts = np.searchsorted(groups, groups)
    ends = np.searchsorted(groups, groups, "right")
    return values[np.lexsort((-values, groups))][np.minimum(starts + k, ends) - 1]
