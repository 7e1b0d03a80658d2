"""Tests for the models and their derived outputs, using synthetic data with a known signal."""

from inspect import signature

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    when,
    xxhash64,
)
from sensorgrid.models import importance
from sensorgrid.models.nearest_readings import NearestReadings
from sensorgrid.models.trees import Forest, ForestSettings
from sensorgrid.operators.neighborhood import with_lagged_ring_means
from sensorgrid.operators.sampling import assign_folds
from sensorgrid.plans.features.training import BASE_FEATURES
from sensorgrid.runtime import materialize, create_local_df
from tests.support import assert_tables_equal, temporary_conf, collect_rows, utc

FEATURES = ["strong", "weak_a", "weak_b", "constant"]


@pytest.fixture(scope="module")
def planted(spark):
    strong, weak_a, weak_b, noise = np.random.default_rng(9).normal(size=(4, 900))
    label = 20 + 5 * strong + weak_a + 0.1 * noise
    values = np.column_stack([strong, weak_a, weak_b, np.ones(900), label]).tolist()
    schema = ", ".join(
        ["id bigint", *(f"{name} double" for name in [*FEATURES, "actual"])]
    )
    return create_local_df(
        spark, [(row_id, *row) for row_id, row in enumerate(values)], schema
    )


def fit_forest(settings, df):
    return Forest.fit(df, ["id"], FEATURES, "actual", settings)


@pytest.fixture(scope="module")
def forest(planted):
    return fit_forest(ForestSettings(20, depth=6), planted.where("id < 700"))


def test_forest_is_independent_of_partitioning_and_row_order(planted, forest):
    shuffled_df = (
        planted.where("id < 700").repartition(5).sortWithinPartitions("weak_b")
    )
    refitted = fit_forest(ForestSettings(20, depth=6), shuffled_df)
    assert_tables_equal(refitted.predict(planted), forest.predict(planted))


def test_forest_is_independent_of_parallelism(spark, planted, monkeypatch):
    replicated_df = planted.withColumn(
        "id", explode(sequence(col("id") * 12, col("id") * 12 + 11))
    )
    predictions = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with temporary_conf(spark, {"spark.sql.shuffle.partitions": cores}):
            model = fit_forest(ForestSettings(5, depth=3), replicated_df)
        predictions.append(model.predict(planted))
    assert_tables_equal(*predictions)


def test_saved_model_preserves_feature_order(spark, planted, forest, tmp_path):
    forest.save(str(tmp_path / "model"))
    loaded = Forest.load(spark, str(tmp_path / "model"))
    assert list(loaded.features) == FEATURES and loaded.settings == forest.settings
    expected_df = forest.predict(planted)
    reordered_df = loaded.predict(planted.select(planted.columns[::-1]))
    assert_tables_equal(reordered_df.select(expected_df.columns), expected_df)


def test_fit_raises_on_empty_input(planted):
    with pytest.raises(ValueError, match="no rows"):
        fit_forest(ForestSettings(), planted.where("id < 0"))


def test_split_and_permutation_importance_identify_strong_feature(
    spark, planted, forest
):
    split_df = importance.split_importance(spark, forest)
    assert collect_rows(split_df.select("feature", "importance_rank")) == [
        (name, rank) for rank, name in enumerate(FEATURES, 1)
    ]
    permutation_df = importance.permutation_importance(
        forest, planted.where("id >= 700"), "id", "actual"
    )
    groups = importance.group_importance(
        split_df, permutation_df, {"weak_": "weak"}
    ).collect()
    assert [(g.list_position, g.feature_group, g.n_features) for g in groups] == [
        (1, "strong", 1),
        (2, "weak", 2),
        (3, "constant", 1),
    ]
    assert sum(g.impurity for g in groups) == pytest.approx(1)
    assert sum(g.permutation_share for g in groups) == pytest.approx(1)
    assert groups[-1].impurity == groups[-1].permutation == 0


@pytest.fixture(scope="module")
def ring_world(spark):
    """Build rows labelled with the adjacent cell's current value + its lag-1 value + an image score."""

    def hash_noise(*cols):
        return pmod(xxhash64(*cols), lit(100)) / 10

    slot = expr("id div 20")
    sensor = col("id") % 20
    readings_df = spark.range(600).select(
        *(col("id").alias("entry_id"), sensor.alias("sensor_id")),
        *(
            timestamp_seconds(slot * 600).alias("ts"),
            (10 * sensor).cast("int").alias("x"),
        ),
        *(lit(0).alias(name) for name in ("y", "lat", "lon", *BASE_FEATURES)),
        when(slot % 4 == 3, "dev").otherwise("train").alias("dataset"),
        (
            hash_noise(sensor, slot) + hash_noise(sensor, slot - 1) + hash_noise(sensor)
        ).alias("um2_5"),
        hash_noise(sensor, slot).alias("next_door"),
    )
    sources_df = readings_df.select(
        "ts", (col("x") + 1).alias("x"), "y", col("next_door").alias("um2_5")
    )
    images_df = readings_df.select(
        "sensor_id", "lat", "lon", array(hash_noise("sensor_id")).alias("scores")
    )
    features_df = materialize(
        with_lagged_ring_means(readings_df, sources_df, "um2_5").drop("lag_steps")
    )
    return features_df, sources_df, images_df.distinct()


def held_out_r2(metrics_df):
    return dict(
        collect_rows(metrics_df.where("dataset = 'dev'").select("variant", "r2"))
    )


def test_nearest_readings_prioritize_time_break_ties_by_id_and_round_trip(
    spark, tmp_path
):
    noon = utc("2019-11-01 12:00")
    later = utc("2019-11-01 12:10")
    rows = [
        (3, noon, 1.0, 0.0, 10.0),
        (2, noon, -1.0, 0.0, 20.0),
        (1, later, 0.0, 0.0, 60.0),
    ]
    schema = "entry_id bigint, ts timestamp, lat double, lon double, v double"
    train_df, query_df = (
        create_local_df(spark, r, schema) for r in (rows, [(9, noon, 0.0, 0.0, None)])
    )
    NearestReadings.fit(train_df, "v", k=2).save(str(tmp_path))
    model = NearestReadings.load(spark, str(tmp_path))
    assert model.k == 2
    sweep_df = model.sweep(query_df, [1, 2, 9]).select("k", "predicted")
    assert dict(collect_rows(sweep_df)) == {1: 20, 2: 15, 9: 30}
    spatial_model = NearestReadings.fit(train_df, "v", k=1, minute_weight=0.01)
    assert spatial_model.predict(query_df).first().predicted == 60
