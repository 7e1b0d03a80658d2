"""Distance metrics and the Euclidean embeddings used for nearest-neighbour search.

Coordinates are sequences with one entry per axis: a NumPy row of all points, or a Spark column.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from types import ModuleType

import numpy as np
from pyspark.sql import Column

from sensorgrid.functions.geo import (
    FLATTENING,
    distance_km,
    is_valid_position,
    unit_vector,
)
from sensorgrid.functions.numbers import is_finite


class Metric:
    """Euclidean distance over any number of finite coordinates.

    Subclasses define other distances, but embed points in a Euclidean space that approximately
    preserves distance order: if a is no farther than b, its embedded distance is at most `slack`
    times that of b. `diameter` bounds the embedded distance between any two possible neighbours.
    """

    slack = 1.0
    diameter = math.inf

    def accepts(self, coordinates: Sequence[Column]) -> Column:
        """Return whether a row's coordinates are valid for this metric."""
        return reduce(operator.and_, [is_finite(axis) for axis in coordinates])

    def embed(self, coordinates: Sequence, backend: ModuleType = np) -> Sequence:
        """Map the coordinates into the Euclidean search space."""
        return coordinates

    def distance(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the element-wise distances between two arrays of points."""
        return np.sqrt(sum(np.square(second - first)))


class _LatLonMetric(Metric):
    diameter = math.hypot(180, 360)

    def accepts(self, coordinates: Sequence[Column]) -> Column:
        return is_valid_position(*coordinates)


class _KilometreMetric(_LatLonMetric):
    slack = 1 / (1 - FLATTENING)
    diameter = 2.0

    def embed(self, coordinates: Sequence, backend: ModuleType = np) -> Sequence:
        return unit_vector(*coordinates, backend)

    def distance(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return distance_km(*first, *second, np)


class GroupedMetric(Metric):
    """A metric that only matches points with the same integer group key, their last coordinate.

    Groups are spaced along an extra axis by more than the diameter, so a single search handles
    all of them.
    """

    def __init__(self, inner: Metric) -> None:
        if math.isinf(inner.diameter):
            raise ValueError("groups need a metric with a finite diameter")
        self.inner = inner
        self.slack = inner.slack
        self.diameter = inner.diameter

    def accepts(self, coordinates: Sequence[Column]) -> Column:
        return self.inner.accepts(coordinates[:-1]) & is_finite(coordinates[-1])

    def embed(self, coordinates: Sequence, backend: ModuleType = np) -> Sequence:
        group_spacing = math.ceil(4 * self.diameter)
        return [
            *self.inner.embed(coordinates[:-1], backend),
            coordinates[-1] * group_spacing,
        ]

    def distance(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.inner.distance(first[:-1], second[:-1])


EUCLIDEAN = Metric()
DEGREES = _LatLonMetric()
KILOMETRES = _KilometreMetric()
