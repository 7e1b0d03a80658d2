"""Check the tree learners against brute-force searches and hand-computed results."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr, lit, rand

from sensorgrid.models.trees import (
    Forest,
    ForestSettings,
    growth,
    histograms,
    parts,
)
from sensorgrid.models.trees.growth import grow_trees
from sensorgrid.models.trees.nodes import (
    NULL_INDEX,
    TreeTraverser,
    make_leaves,
    group_nodes_by,
)
from sensorgrid.models.trees.samples import Samples, iter_sample_blocks, sample_dtype
from sensorgrid.models.trees.subtrees import RankedSamples, SplitRules
from sensorgrid.runtime import (
    BROADCAST_SETTING,
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    create_local_df,
)
from tests.support import assert_tables_equal, temporary_conf, get_physical_plan

FEATURES = ["dense", "sparse", "steps", "constant"]
# These settings build the top levels from histograms and the remaining subtrees within tasks.
UNLIMITED_DEPTH_SETTINGS = ForestSettings(
    n_trees=3, depth=None, min_leaf=1, bins=8, task_rows=150
)


@pytest.fixture(scope="module")
def rows(spark):
    """600 training rows, the last 200 of which have identical feature values."""
    rng = np.random.default_rng(5)
    dense, noise = rng.normal(size=(2, 600))
    values = [dense, rng.random(600) * (rng.random(600) < 0.2), rng.integers(0, 4, 600)]
    values = np.column_stack([*values, np.ones(600)])
    values[400:] = [9, 0, 0, 1]
    data = np.column_stack([values, values @ [3, 8, 1, 0] + noise]).tolist()
    schema = ", ".join(
        ["id bigint", *(f"{name} double" for name in [*FEATURES, "actual"])]
    )
    return create_local_df(
        spark, [(row_id, *row) for row_id, row in enumerate(data)], schema
    )


@pytest.fixture(scope="module")
def samples(rows):
    return Samples.of(rows, ["id"], FEATURES, "actual")


@pytest.fixture(scope="module")
def records(samples):
    return np.concatenate(
        list(iter_sample_blocks(samples.table.toArrow().to_batches(), len(FEATURES)))
    )


@pytest.fixture(scope="module")
def edges(samples):
    return samples.bin_edges(8)


@pytest.fixture(scope="module")
def unlimited(samples):
    return Forest(
        grow_trees(samples, UNLIMITED_DEPTH_SETTINGS.trees()),
        samples.features,
        UNLIMITED_DEPTH_SETTINGS,
    )


def iter_node_samples(nodes, root_samples):
    """Yield each tree node with the training samples routed to it."""
    nodes_by_id = {node["node"]: node for node in nodes}
    stack = [(0, root_samples)]
    while stack:
        node_id, node_samples = stack.pop()
        yield (node := nodes_by_id.pop(node_id)), node_samples
        if node["feature"] != NULL_INDEX:
            left_mask = node_samples["values"][:, node["feature"]] < node["threshold"]
            stack += [
                (node["left"], node_samples[left_mask]),
                (node["left"] + 1, node_samples[~left_mask]),
            ]
    assert not nodes_by_id


def split_gain(labels, left_mask):
    children = labels[left_mask], labels[~left_mask]
    return labels.var() * len(labels) - sum(
        child.var() * len(child) for child in children
    )


def best_gain(node_samples, min_leaf, thresholds=None):
    values = node_samples["values"].T
    masks = [
        column < t
        for column, candidates in zip(values, thresholds or values)
        for t in set(candidates)
    ]
    valid_masks = [
        mask for mask in masks if min_leaf <= mask.sum() <= len(mask) - min_leaf
    ]
    return max(
        (split_gain(node_samples["label"], mask) for mask in valid_masks), default=None
    )


def grown(values, labels, rules):
    records = np.zeros(len(labels), sample_dtype(len(values[0])))
    records["values"], records["label"] = values, labels
    sample_indices = np.arange(len(labels))
    rng = np.random.default_rng(0)
    return (
        RankedSamples(records).grow(make_leaves(1)[0], sample_indices, rules, rng),
        records,
    )


@pytest.mark.parametrize(("min_leaf", "depth"), [(1, None), (4, None), (2, 3)])
def test_subtree_splits_match_exhaustive_search(min_leaf, depth):
    rng = np.random.default_rng(min_leaf)
    values = rng.normal(size=(120, 4)).round(1)
    labels = rng.normal(size=120)
    nodes, records = grown(values, labels, SplitRules(4, min_leaf, depth))
    for node, node_samples in iter_node_samples(nodes, records):
        assert node["n_draws"] == len(node_samples)
        assert node["value"] == pytest.approx(node_samples["label"].mean())
        if node["feature"] == NULL_INDEX:
            assert node["depth"] == depth or best_gain(node_samples, min_leaf) is None
        else:
            left_mask = node_samples["values"][:, node["feature"]] < node["threshold"]
            expected_gain = pytest.approx(best_gain(node_samples, min_leaf))
            assert (
                split_gain(node_samples["label"], left_mask)
                == expected_gain
                == node["gain"]
            )


def test_all_feature_split_search_peak_memory_is_under_twice_feature_matrix_size():
    records = np.zeros(20_000, sample_dtype(64))
    rng = np.random.default_rng(3)
    records["values"] = rng.random((20_000, 64))
    records["label"] = records["values"][:, 41] > 0.5
    ranked_samples = RankedSamples(records)
    tracemalloc.start()
    nodes = ranked_samples.grow(
        make_leaves(1)[0], np.arange(20_000), SplitRules(64, 1, 1), rng
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert nodes["feature"][0] == 41 and peak_bytes < 2 * records["values"].nbytes


def test_splitting_handles_zero_gain_feature_subset_fallback_and_adjacent_floats():
    next_float = np.nextafter(1.0, 2.0)
    values = np.array([[a, *[0] * 8, b] for a in (1.0, next_float) for b in (0, 1)])
    nodes, _ = grown(values, [0, 1, 1, 0], SplitRules(1, 1, None))
    assert TreeTraverser(nodes).estimates(values).tolist() == [0, 1, 1, 0]


def test_large_nodes_split_on_best_bin_edge(samples, records, edges):
    settings = ForestSettings(2, "all", 50, depth=2, min_leaf=7, bins=8, task_rows=1)
    node_table = grow_trees(samples, settings.trees()).toArrow()
    for tree, nodes in zip(
        settings.trees(), group_nodes_by(node_table, "tree"), strict=True
    ):
        assert set(nodes["part"]) == {NULL_INDEX} and nodes["depth"].max() == 2
        for node, node_samples in iter_node_samples(
            nodes, np.repeat(records, tree.draws(records))
        ):
            assert node["value"] == pytest.approx(node_samples["label"].mean())
            if node["feature"] != NULL_INDEX:
                assert node["gain"] == pytest.approx(best_gain(node_samples, 7, edges))


@pytest.mark.parametrize("shard_bytes", [2000, 2**20])
def test_shallow_forest_uses_subtree_tasks_only_when_no_bin_split_exists(
    samples, records, edges, monkeypatch, shard_bytes
):
    monkeypatch.setattr(histograms, "_SHARD_BYTES", shard_bytes)
    settings = ForestSettings(3, depth=5, min_leaf=3, bins=8, task_rows=599)
    node_table = grow_trees(samples, settings.trees()).toArrow()
    for tree, nodes in zip(
        settings.trees(), group_nodes_by(node_table, "tree"), strict=True
    ):
        assert nodes["depth"][nodes["part"] == NULL_INDEX].max() == 5
        for node, node_samples in iter_node_samples(
            nodes, np.repeat(records, tree.draws(records))
        ):
            assert node["n_draws"] == len(node_samples)
            assert node["value"] == pytest.approx(node_samples["label"].mean())
            if node["part"] == node["node"]:
                assert best_gain(node_samples, 3, edges) is None
            if node["feature"] == NULL_INDEX:
                assert node["depth"] == 5 or best_gain(node_samples, 3) is None
            elif node["part"] == NULL_INDEX:
                feature_subsets = tree.turns(np.array([node["node"]]), 4).reshape(2, 2)
                subset_edges = [
                    [edges[f] if f in subset else [] for f in range(4)]
                    for subset in feature_subsets
                ]
                gains = [
                    best_gain(node_samples, 3, thresholds)
                    for thresholds in subset_edges
                ]
                assert node["gain"] == pytest.approx(
                    next(g for g in gains if g is not None)
                )


def test_shallow_forest_with_many_features_uses_only_histogram_splits(
    spark, monkeypatch
):
    monkeypatch.setattr(histograms, "_SHARD_BYTES", 5000)
    features = {f"x{i}": rand(100 * i) for i in range(19)}
    df = (
        spark.range(500)
        .withColumns(features)
        .withColumn("y", expr("x1 + x9 * 2 + x18 * 3"))
    )
    samples = Samples.of(df, ["id"], list(features), "y")
    records = np.concatenate(
        list(iter_sample_blocks(samples.table.toArrow().to_batches(), 19))
    )
    trees = ForestSettings(3, "all", depth=3, bins=8, task_rows=499).trees()
    edges = samples.bin_edges(8)
    node_table = grow_trees(samples, trees).toArrow()
    for tree, nodes in zip(trees, group_nodes_by(node_table, "tree"), strict=True):
        assert set(nodes["part"]) == {NULL_INDEX} and {9, 18} <= set(nodes["feature"])
        for node, node_samples in iter_node_samples(
            nodes, np.repeat(records, tree.draws(records))
        ):
            assert node["value"] == pytest.approx(node_samples["label"].mean())
            if node["feature"] != NULL_INDEX:
                assert node["gain"] == pytest.approx(best_gain(node_samples, 5, edges))


def test_large_node_within_one_bin_falls_back_to_exact_split(rows):
    samples = Samples.of(rows.where("id < 400"), ["id"], ["dense"], "actual")
    records = np.concatenate(
        list(iter_sample_blocks(samples.table.toArrow().to_batches(), 1))
    )
    (tree,) = ForestSettings(1, depth=3, min_leaf=2, bins=2, task_rows=60).trees()
    (nodes,) = group_nodes_by(grow_trees(samples, [tree]).toArrow(), "tree")
    assert nodes["depth"][nodes["part"] == NULL_INDEX].max() == 3
    for node, node_samples in iter_node_samples(
        nodes, np.repeat(records, tree.draws(records))
    ):
        assert node["n_draws"] == len(node_samples)
        if node["depth"] in (1, 2):
            assert node["gain"] == pytest.approx(best_gain(node_samples, 2))


def test_unlimited_depth_trees_are_fully_grown_and_respect_task_row_limit(
    unlimited, records
):
    nodes_per_tree = group_nodes_by(unlimited.nodes.toArrow(), "tree")
    for tree, nodes in zip(
        UNLIMITED_DEPTH_SETTINGS.trees(), nodes_per_tree, strict=True
    ):
        for node, node_samples in iter_node_samples(
            nodes, np.repeat(records, tree.draws(records))
        ):
            assert node["n_draws"] == len(node_samples)
            assert node["value"] == pytest.approx(node_samples["label"].mean())
            assert (node["feature"] == NULL_INDEX) == (
                np.ptp(node_samples["values"], axis=0) == 0
            ).all()
            assert (node["part"] == NULL_INDEX) == (
                len(node_samples) > UNLIMITED_DEPTH_SETTINGS.task_rows
            )
        assert len(set(nodes["part"])) > 3


def test_predictions_match_when_forest_is_too_large_to_broadcast(
    spark, rows, unlimited, monkeypatch
):
    expected_df = unlimited.predict(rows)
    assert "Exchange" not in get_physical_plan(expected_df)
    monkeypatch.setattr(parts, "TASK_ROWS", 40)
    monkeypatch.setattr(parts, "_BROADCAST_NODES", 20)
    with temporary_conf(spark, {BROADCAST_SETTING: "0"}):
        assert_tables_equal(unlimited.predict(rows), expected_df)


def test_deep_trees_are_processed_in_batches_with_shuffle_cleanup(
    spark, rows, samples, unlimited, monkeypatch
):
    def spy_materialize(batch_df):
        cleanup_flags.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        return materialize(batch_df)

    expected = unlimited.predict(rows).toArrow()
    cleanup_flags = []
    monkeypatch.setattr(parts, "_WAVE_ROWS", 1)
    for module in (growth, parts):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    with temporary_conf(
        spark, {BROADCAST_SETTING: "0", SHUFFLE_CLEANUP_SETTING: "false"}
    ):
        forest = replace(
            unlimited, nodes=grow_trees(samples, UNLIMITED_DEPTH_SETTINGS.trees())
        )
        assert_tables_equal(forest.predict(rows), expected)
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    assert cleanup_flags.count("true") == 2 * UNLIMITED_DEPTH_SETTINGS.n_trees
    assert_tables_equal(forest.nodes, unlimited.nodes)


def test_in_bag_predictions_equal_training_labels(rows, unlimited, records):
    predictions = unlimited.predict_in_bag(rows, ["id"], col("id") < 400).toPandas()
    in_bag_counts = sum(
        np.sign(tree.draws(records)) for tree in UNLIMITED_DEPTH_SETTINGS.trees()
    )
    expected_counts = predictions.actual.map(
        dict(zip(records["label"], in_bag_counts))
    ) * (predictions.id < 400)
    assert predictions.n_in_bag.tolist() == expected_counts.tolist()
    in_bag_labels = predictions.actual.where(predictions.n_in_bag > 0)
    np.testing.assert_allclose(predictions.in_bag_predicted, in_bag_labels)


@pytest.mark.parametrize("percent", [10, 100])
def test_trees_sample_independently_with_replacement_at_configured_rate(percent):
    records = np.zeros(100_000, sample_dtype(1))
    records["key"] = np.arange(len(records))
    counts_a, counts_b = (
        tree.draws(records) for tree in ForestSettings(2, "all", percent).trees()
    )
    assert counts_a.mean() == pytest.approx(percent / 100, rel=0.03)
    assert (counts_a == 0).mean() == pytest.approx(np.exp(-percent / 100), abs=0.005)
    assert abs(np.corrcoef(counts_a, counts_b)[0, 1]) < 0.015


def test_sparse_feature_retains_multiple_bins(edges, records):
    dense, sparse, steps, constant = edges
    assert (
        steps.tolist() == [0.5, 1.5, 2.5] and not len(constant) and 5 < len(dense) < 8
    )
    assert len(sparse) > 3 and sparse[0] < np.unique(records["values"][:, 1])[1]


def test_predict_rejects_null_features(rows, unlimited):
    with pytest.raises(PythonException, match="missing or not finite"):
        unlimited.predict(rows.withColumn("steps", lit(None).cast("double"))).collect()
