"""Exact nearest-neighbour join."""

from sensorgrid.operators.nearest.join import Neighbors
from sensorgrid.operators.nearest.metrics import DEGREES, EUCLIDEAN, KILOMETRES, Metric

__all__ = ["DEGREES", "EUCLIDEAN", "KILOMETRES", "Metric", "Neighbors"]
