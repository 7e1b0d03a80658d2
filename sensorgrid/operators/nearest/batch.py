"""Task-local k-nearest-neighbour search for a batch of points against a bounded target table."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

from sensorgrid.operators.nearest.metrics import Metric

_PAIRS_AT_ONCE = 2**14
_BOX_BATCH_SIZE = 16


def to_coordinate_matrix(axes: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert Arrow columns to a matrix with one row per axis, mapping nulls to NaN."""
    return np.array([axis.to_numpy(zero_copy_only=False) for axis in axes], dtype=float)


def squared_search_bound(
    squared_dist: np.ndarray | float, metric: Metric
) -> np.ndarray | float:
    """Return the squared embedded radius containing any target nearer than one at `squared_dist`."""
    return (
        np.minimum(np.sqrt(squared_dist), metric.diameter) * metric.slack * (1 + 1e-9)
        + 1e-12
    ) ** 2


def _kth_smallest(squared_dist: np.ndarray, k: int) -> np.ndarray:
    if squared_dist.shape[-1] < k:
        return np.full(squared_dist.shape[:-1], np.inf)
    return (
        squared_dist.min(axis=-1)
        if k == 1
        else np.partition(squared_dist, k - 1)[..., k - 1]
    )


def _iter_candidate_pairs(
    points: np.ndarray,
    query_ids: np.ndarray,
    targets: np.ndarray,
    k: int,
    metric: Metric,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (point, target) index pairs that include the k nearest targets of every query point.

    The points are bisected recursively. Each half prunes the targets whose minimum distance to its
    bounding box exceeds the k-th smallest distance from a target to the box's farthest corner.
    """
    stack = [(query_ids, np.arange(targets.shape[1]))]
    while stack:
        point_ids, target_ids = stack.pop()
        if not (len(point_ids) and len(target_ids)):
            continue
        point_coords = points.take(point_ids, axis=1)
        target_coords = targets.take(target_ids, axis=1)
        low = point_coords.min(axis=1, keepdims=True)
        high = point_coords.max(axis=1, keepdims=True)
        min_squared_dist = np.square(target_coords - target_coords.clip(low, high)).sum(
            axis=0
        )
        max_squared_dist = np.square(
            np.maximum(target_coords - low, high - target_coords)
        ).sum(axis=0)
        in_range = np.flatnonzero(
            min_squared_dist
            <= squared_search_bound(_kth_smallest(max_squared_dist, k), metric)
        )
        target_ids = target_ids[in_range]
        target_coords = target_coords.take(in_range, axis=1)
        if len(point_ids) * len(target_ids) <= _PAIRS_AT_ONCE or (low == high).all():
            squared_dist = np.square(
                point_coords[:, :, None] - target_coords[:, None, :]
            ).sum(axis=0)
            rows, columns = np.nonzero(
                squared_dist
                <= squared_search_bound(_kth_smallest(squared_dist, k), metric)[:, None]
            )
            yield point_ids[rows], target_ids[columns]
        else:
            axis = np.argmax(high - low)
            in_lower_half = (point_coords[axis] < (low[axis] + high[axis]) / 2) | (
                point_coords[axis] == low[axis]
            )
            stack += [
                (point_ids[in_lower_half], target_ids),
                (point_ids[~in_lower_half], target_ids),
            ]


class TargetIndex:
    """A searchable table of targets, with coordinate columns followed by attribute columns.

    The first attribute column breaks ties between equal distances.
    """

    def __init__(self, table: pa.Table, n_axes: int, metric: Metric) -> None:
        table = table.sort_by(table.column_names[n_axes])
        self.metric = metric
        self.coordinates = to_coordinate_matrix(table.columns[:n_axes])
        self.embedded = np.array(metric.embed(self.coordinates))
        self.names = table.column_names[n_axes:]
        self.values = [values.combine_chunks() for values in table.columns[n_axes:]]

    def nearest_to(
        self, coordinates: np.ndarray, k: int
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each point's k nearest targets in order, and its squared search bound.

        Targets in other tables can only be nearer if they are within that bound. A point with a NaN
        coordinate gets an empty list.
        """
        n_points = coordinates.shape[1]
        embedded = np.array(self.metric.embed(coordinates))
        valid_ids = np.flatnonzero(np.isfinite(embedded).all(axis=0))
        pairs = _iter_candidate_pairs(
            embedded, valid_ids, self.embedded, k, self.metric
        )
        # For a distant point, a whole cluster of targets can be candidates, so keep only the top k
        # from each batch.
        top_k = [
            self._best(batch, coordinates, k)
            for batch in batched(pairs, _BOX_BATCH_SIZE)
        ]
        point_ids, target_ids = np.concatenate([np.empty((2, 0), int), *top_k], axis=1)
        order = np.argsort(point_ids, kind="stable")
        point_ids, target_ids = point_ids[order], target_ids[order]
        offsets = np.searchsorted(point_ids, np.arange(n_points + 1)).astype(np.int32)

        kth_squared_dist = np.full(n_points, np.inf)
        complete_ids = np.flatnonzero(np.diff(offsets) == k)
        kth_targets = self.embedded.take(
            target_ids[offsets[complete_ids + 1] - 1], axis=1
        )
        kth_squared_dist[complete_ids] = np.square(
            embedded.take(complete_ids, axis=1) - kth_targets
        ).sum(axis=0)

        distance = pa.array(self._distance(coordinates, point_ids, target_ids))
        attributes = [values.take(target_ids) for values in self.values]
        neighbors = pa.StructArray.from_arrays(
            [distance, *attributes], ["distance", *self.names]
        )
        return pa.ListArray.from_arrays(offsets, neighbors), squared_search_bound(
            kth_squared_dist, self.metric
        )

    def _distance(
        self, points: np.ndarray, point_ids: np.ndarray, target_ids: np.ndarray
    ) -> np.ndarray:
        point_coords = points.take(point_ids, axis=1)
        target_coords = self.coordinates.take(target_ids, axis=1)
        return self.metric.distance(point_coords, target_coords)

    def _best(
        self, candidates: Sequence[tuple], points: np.ndarray, k: int
    ) -> np.ndarray:
        """Return (point, target) index pairs for each point's k nearest candidates, nearest first."""
        pairs = np.concatenate(candidates, axis=1)
        # Each point's candidates arrive in tie-breaker order, which this stable sort preserves.
        pairs = pairs[:, np.lexsort((self._distance(points, *pairs), pairs[0]))]
        rank = np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
        return pairs[:, rank < k]
