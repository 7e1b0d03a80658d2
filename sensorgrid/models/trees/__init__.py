"""Regression trees on Spark: random forests of any depth, and boosting with leaf regularization.

MLlib keeps a histogram for every node regardless of its row count, assembles all trees in one
process, limits depth to 30 and has no leaf regularization. Here, only large nodes are split using
histograms aggregated by Spark. Small subtrees are completed in parallel within tasks, and a forest
is stored as a table.
"""

from sensorgrid.models.trees.forest import Forest
from sensorgrid.models.trees.growth import ForestSettings

__all__ = ["Forest", "ForestSettings"]
