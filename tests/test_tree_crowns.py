"""Per-level histograms built from cached split predicates match row-by-row tree traversal."""

from unittest.mock import Mock

import numpy as np
import pytest

from sensorgrid.models.trees import ForestSettings, growth, histograms
from sensorgrid.models.trees.nodes import TreeTraverser
from sensorgrid.models.trees.samples import random_bits

N_ROWS, N_FEATURES, N_BINS = 9001, 9, 8


@pytest.fixture
def rows():
    rng = np.random.default_rng(2)
    bins = rng.integers(0, N_BINS, (N_FEATURES, N_ROWS), np.uint8)
    labels = bins.sum(axis=0) + rng.normal(size=N_ROWS)
    return {
        "key": np.arange(N_ROWS),
        "fold": np.zeros(N_ROWS, "i4"),
        "label": labels,
        "bins": bins,
    }


def make_shard(rows, row_order):
    index_chunks = np.array_split(row_order, 3)
    blocks = [
        {name: array[..., chunk].tobytes() for name, array in rows.items()}
        for chunk in index_chunks
    ]
    return histograms._Shard(blocks, N_FEATURES, N_BINS, n_trees=100)


def grow_histogram_levels(shard, tree):
    top_tree = growth._TopTree(0, tree, N_ROWS, N_FEATURES)
    edges = np.tile(np.arange(N_BINS) + 0.5, (N_FEATURES, 1))
    while len(top_tree.open):
        hist_rows = [
            row | {"summed": False}
            for row in histograms._iter_rows(shard.tallies(0, top_tree.level()))
        ]
        top_tree.found, _ = histograms._best_splits(top_tree.level(), hist_rows, edges)
        yield top_tree
        top_tree.advance()


@pytest.mark.parametrize("order", ["key", "label"])
def test_node_statistics_match_row_traversal_at_every_level(rows, order):
    (tree,) = ForestSettings(1, min_leaf=2, task_rows=N_ROWS - 1).trees()
    bootstrap_indices = np.repeat(np.arange(N_ROWS), tree.draws(rows))
    values = rows["bins"].T[bootstrap_indices].astype(float)
    labels = rows["label"][bootstrap_indices]
    for top_tree in grow_histogram_levels(
        make_shard(rows, rows[order].argsort()), tree
    ):
        leaf_indices = TreeTraverser(top_tree.nodes).ends(values)
        for node, stats in zip(top_tree.open, top_tree.found):
            node_labels = labels[leaf_indices == node]
            assert (stats["least_label"], stats["most_label"]) == (
                node_labels.min(),
                node_labels.max(),
            )
            assert stats["n"] == len(node_labels) and stats["total"] == pytest.approx(
                node_labels.sum()
            )
            if stats["offer"] != histograms.NO_FEATURE_SUBSET:
                left_labels = node_labels[
                    values[leaf_indices == node, stats["feature"]] < stats["threshold"]
                ]
                assert stats["n_left"] == len(left_labels)
                assert stats["total_left"] == pytest.approx(left_labels.sum())
    assert top_tree.nodes["depth"].max() == 12


def test_shard_evaluates_each_split_predicate_once_across_trees(rows, monkeypatch):
    monkeypatch.setattr(histograms, "note_answers", Mock(wraps=histograms.note_answers))
    shard = make_shard(rows, rows["key"])
    for tree in ForestSettings(5, depth=7, task_rows=N_ROWS - 1).trees():
        assert len(list(grow_histogram_levels(shard, tree))) == 7
    n_evaluations = sum(
        call.args[2].size for call in histograms.note_answers.call_args_list
    )
    assert 0 < n_evaluations <= N_ROWS * N_FEATURES * N_BINS


@pytest.mark.parametrize("percent", [1, 50, 100, 300])
def test_bootstrap_counts_match_full_precision_inverse_cdf_lookup(percent):
    (tree,) = ForestSettings(1, sample_percent=percent).trees()
    keys, (salt, cdf_bounds, _) = np.arange(-100_000, 100_000), tree._chance
    np.testing.assert_equal(
        tree.draws({"key": keys}), cdf_bounds.searchsorted(random_bits(keys, salt))
    )
