"""Verify that model fitting does not copy or reprocess materialized training data."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, rand

from sensorgrid.models.trees import Forest, ForestSettings, samples
from sensorgrid.plans.features.training import FEATURES, LABEL, split_and_impute
from sensorgrid.plans.modelling import trees
from sensorgrid.runtime import materialize
from tests.support import assert_tables_equal, get_physical_plan


@pytest.fixture(scope="module")
def train(spark):
    columns = {
        name: F.round(rand(9 * i), 2) for i, name in enumerate([*FEATURES, LABEL])
    }
    df = spark.range(0, 120, 1, 2).toDF("entry_id").withColumns(columns)
    return materialize(df.withColumn("dataset", lit("train")))


def test_production_forest_matches_direct_fit_without_rematerializing(
    train, monkeypatch
):
    expected = Forest.fit(train, ["entry_id"], FEATURES, LABEL, ForestSettings(depth=2))
    monkeypatch.setattr(samples, "materialize", Mock(wraps=materialize))
    assert_tables_equal(trees.fit_forest(train, depth=2).nodes, expected.nodes)
    assert not samples.materialize.called


def spy_on_groupings(df, monkeypatch):
    """Patch groupBy and return a list that records each aggregation by feature and step."""
    group_by, recorded_keys = type(df).groupBy, []

    def spy_group_by(input_df, *keys):
        recorded_keys.extend(key for key in keys if "step" in str(key))
        return group_by(input_df, *keys)

    monkeypatch.setattr(type(df), "groupBy", spy_group_by)
    return recorded_keys


def test_bin_edges_for_two_models_are_computed_in_one_pass(train, monkeypatch):
    train_samples = samples.Samples.of(train, ["entry_id"], FEATURES[:3], LABEL)
    expected = [train_samples.bin_edges(n_bins) for n_bins in (4, 9)]
    recorded_keys = spy_on_groupings(train, monkeypatch)
    precomputed = train_samples.with_edges(4, 9)
    np.testing.assert_equal(
        [precomputed.bin_edges(n_bins) for n_bins in (4, 9)], expected
    )
    assert len(recorded_keys) == 1 and [len(edges[0]) for edges in expected] == [3, 8]


def test_model_comparison_scans_each_dataset_once(train):
    test_df = train.where("entry_id < 50").withColumn("dataset", lit("test"))
    models = {
        f"depth_{depth}": trees.fit_forest(train, depth=depth) for depth in (1, 3)
    }
    metrics_df = trees._evaluate_against_mean_baseline(models, train, test_df)
    assert get_physical_plan(metrics_df).count("FileScan") == 2
    metrics = {(row.model, row.dataset): row for row in metrics_df.collect()}
    assert len(metrics) == 6
    for name, model in models.items():
        (mae,) = (
            model.predict(test_df)
            .agg(avg(F.abs(col(LABEL) - col("predicted"))))
            .first()
        )
        assert (
            metrics[name, "test"].mae == pytest.approx(mae)
            and metrics[name, "test"].n == 50
        )
        assert metrics[name, "test"].baseline_rmse == metrics["mean", "test"].rmse


def test_split_and_impute_gives_same_result_without_copying_stored_input(train):
    df = train.withColumn(
        "monitor_pm25", expr("if(entry_id % 3 = 0, NULL, monitor_pm25)")
    )
    actual_df = split_and_impute(df, kept=["entry_id"], are_stored=True)
    assert set(actual_df.inputFiles()) == set(train.inputFiles())
    assert_tables_equal(actual_df, split_and_impute(df, kept=["entry_id"]))
