"""Tests that ensemble scoring with shared top-level splits matches per-tree traversal."""

from unittest.mock import Mock

import numpy as np
import pytest

from sensorgrid.models.trees import ensemble
from sensorgrid.models.trees.nodes import TreeTraverser, make_leaves
from sensorgrid.models.trees.samples import sample_dtype
from sensorgrid.models.trees.subtrees import RankedSamples, SplitRules


def grown(depth, decimals):
    """Return 12 fitted trees and feature rows, many of which lie exactly on a split threshold."""
    rng = np.random.default_rng(4)
    rows = np.zeros(1501, sample_dtype(4))
    rows["values"] = rng.normal(size=(len(rows), 4)).round(decimals)
    rows["label"] = rows["values"].sum(axis=1) + rng.normal(size=len(rows))
    ranked = RankedSamples(rows)
    rules = SplitRules(2, 1, depth)
    bootstrap_indices = rng.integers(0, len(rows), (12, len(rows)))
    trees = [
        ranked.grow(make_leaves(1)[0], indices, rules, rng)
        for indices in bootstrap_indices
    ]
    return trees, np.vstack(
        [rows["values"], np.tile(trees[0]["threshold"][:, None], 4)]
    )


@pytest.mark.parametrize("decimals", [1, 6])
@pytest.mark.parametrize("depth", [0, 3, 12, None])
def test_ensemble_matches_mean_of_tree_predictions(depth, decimals):
    trees, features = grown(depth, decimals)
    expected = sum(TreeTraverser(nodes).estimates(features) for nodes in trees) / len(
        trees
    )
    for n_rows in (0, 1, len(features)):
        np.testing.assert_equal(
            ensemble.Ensemble(trees).mean(features[:n_rows]), expected[:n_rows]
        )


def test_per_row_lookups_occur_only_below_top_levels(monkeypatch):
    trees, features = grown(8, 1)
    monkeypatch.setattr(ensemble, "pick", Mock(wraps=ensemble.pick))
    monkeypatch.delattr(TreeTraverser, "ends")
    ensemble.Ensemble(trees).mean(features)
    assert ensemble.pick.call_count == 2 * len(trees)
