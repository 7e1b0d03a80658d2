"""Tests for histogram subtraction: when siblings use all features, only the smaller is scanned."""

import numpy as np
from pyspark.sql.functions import expr, rand

from sensorgrid.models.trees import ForestSettings, growth, histograms
from sensorgrid.models.trees.samples import Samples
from tests.support import assert_tables_equal


def test_shard_builds_histogram_only_for_smaller_sibling():
    keys = np.arange(1000)
    bins = np.array([keys < 100, keys % 4], np.uint8)
    block = {
        "key": keys,
        "fold": np.zeros(1000, "i4"),
        "label": [9.0, 1.0] @ bins,
        "bins": bins,
    }
    shard = histograms._Shard(
        [{name: array.tobytes() for name, array in block.items()}], 2, 4
    )
    (tree,) = ForestSettings(1, "all", task_rows=1).trees()
    top_tree = growth._TopTree(0, tree, 1000, 2)
    sample_counts = []
    (root_hist,) = histograms._iter_rows(shard.tallies(0, top_tree.level()))
    top_tree.found, _ = histograms._best_splits(
        top_tree.level(), [root_hist | {"summed": False}], np.ones((2, 4))
    )
    top_tree.advance()
    for hist in histograms._iter_rows(shard.tallies(0, top_tree.level())):
        sample_counts.append(
            np.frombuffer(hist["counts"], np.uint32).sum() / hist["n_turns"]
        )
    assert len(top_tree.open) == 2 and sample_counts == [tree.draws(block)[:100].sum()]


def test_histogram_subtraction_produces_same_trees_as_direct_computation(
    spark, monkeypatch
):
    monkeypatch.setattr(histograms, "_SHARD_BYTES", 9000)
    features = {f"x{i}": rand(100 * i) for i in range(11)}
    df = spark.range(700).withColumns(features).withColumn("y", expr("x1 * x2 + x10"))
    samples = Samples.of(df, ["id"], list(features), "y")
    trees = [
        ForestSettings(
            1, subset_strategy, depth=depth, min_leaf=20, bins=8, task_rows=699
        ).trees()[0]
        for subset_strategy, depth in (("all", 2), ("sqrt", 3), ("all", 5))
    ]
    with_subtraction_df = growth.grow_trees(samples, trees)
    monkeypatch.setattr(growth, "siblings", np.zeros_like)
    assert_tables_equal(with_subtraction_df, growth.grow_trees(samples, trees))
