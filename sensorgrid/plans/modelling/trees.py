"""Train, evaluate and compare the production random forest and gradient-boosted trees."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sensorgrid.models.metrics import error_measures, predict_mean, residuals_by_band
from sensorgrid.models.regressors import Model
from sensorgrid.models.trees import Boosted, BoostSettings, Forest, ForestSettings
from sensorgrid.models.trees.growth import FOREST_BINS, FOREST_DEPTH
from sensorgrid.models.trees.samples import Samples
from sensorgrid.operators.sampling import TEST, TRAIN
from sensorgrid.operators.shaping import conform_to_schema
from sensorgrid.plans.facts.archive import LABEL
from sensorgrid.plans.facts.stations import Stations
from sensorgrid.plans.features.datasets import filter_by_dataset
from sensorgrid.plans.features.training import (
    FEATURES,
    read_train_and_test,
    get_or_build_train_and_test,
)
from sensorgrid.runtime import (
    run_in_parallel,
    materialize,
    create_empty_df,
    log_metrics,
    scratch_scope,
    create_local_df,
)
from sensorgrid.scope import STUDY_REGION, Region
from sensorgrid.sources.store import Store

PRODUCTION_MODEL = "production_model"
FULL_DEPTH_MODEL = "full_depth_forest"

_IN_BAG_SCHEMA = """
    entry_id bigint, dataset string, actual double, predicted double, n_in_bag int,
    in_bag_predicted double"""
_TREES_SCHEMA = (
    "tree int, n_train bigint, start_value double, learning_rate double, nodes string"
)


def _build_samples(train: DataFrame, key: Sequence[str] = ("entry_id",)) -> Samples:
    return Samples.of(train, key, FEATURES, LABEL, are_stored=True)


def fit_forest(
    train: DataFrame,
    key: Sequence[str] = ("entry_id",),
    depth: int = FOREST_DEPTH,
    bins: int = FOREST_BINS,
) -> Forest:
    """Fit the production forest on stored training rows with a unique `key`."""
    return Forest.fit_samples(
        _build_samples(train, key), ForestSettings(depth=depth, bins=bins)
    )


def fit_boosted_trees(
    train: DataFrame, settings: BoostSettings = BoostSettings()
) -> Boosted:
    """The boosted trees, fitted on training rows."""
    return Boosted.fit(train, ["entry_id"], FEATURES, LABEL, settings)


def publish_model(store: Store, model: Forest, name: str = PRODUCTION_MODEL) -> Forest:
    """Publish a forest, by default as the production model, and return the reloaded model."""
    return Forest.load(store.spark, store.publish_with(name, model.save))


def load_production_model(store: Store) -> Forest | None:
    """Load the production model, or return None if it has not been published."""
    model_dir = store.current(PRODUCTION_MODEL)
    return Forest.load(store.spark, model_dir) if model_dir else None


def production_model(
    spark: SparkSession,
    data_dir: str,
    store: Store,
    region: Region,
    stations: Stations | None = None,
) -> Forest:
    """Return the store's production model, training and publishing one if none exists."""
    if model := load_production_model(store):
        return model
    train, _ = get_or_build_train_and_test(data_dir, store, region, stations)
    return publish_model(store, fit_forest(train))


def select_actual_and_predicted(
    predictions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select `extra_columns`, the label aliased as `actual`, and `predicted`."""
    return predictions.select(*extra_columns, col(LABEL).alias("actual"), "predicted")


def get_or_build_model_and_test_rows(
    data_dir: str, store: Store, region: Region
) -> tuple[Forest, DataFrame]:
    """Return the store's production model and test rows, building either if missing."""
    train, test = get_or_build_train_and_test(data_dir, store, region)
    return load_production_model(store) or publish_model(store, fit_forest(train)), test


def score_and_report(
    name: str, model: Model, test: DataFrame, key: Sequence[str] = ("entry_id",)
) -> DataFrame:
    """Return the test rows' `actual` and `predicted` values and log error metrics under `name`."""
    scored = materialize(select_actual_and_predicted(model.predict(test), *key))
    log_metrics(
        name, **error_measures(scored).select("n", "rmse", "r2").first().asDict()
    )
    return scored


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    depth: int = FOREST_DEPTH,
    bins: int = FOREST_BINS,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Train and publish the production forest, and score the test rows with the stored model."""
    store = Store(spark, out_dir)
    train, test = get_or_build_train_and_test(data_dir, store, region)
    model = publish_model(store, fit_forest(train, depth=depth, bins=bins))
    return score_and_report("forest", model, test)


def train_boosted_trees(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Train the gradient-boosted challenger model and score the test rows."""
    train, test = read_train_and_test(spark, data_dir, region)
    return score_and_report("boosted trees", fit_boosted_trees(train), test)


def fit_full_depth_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Fit a forest with no depth limit, publish it, and score all rows with the published model.

    The node count exceeds 100 times the training row count, so the model is never collected to one
    machine. Each training row also gets its number of in-bag trees and their mean prediction. If
    there are no training rows, no model is published and the result is empty.
    """
    store, key = Store(spark, out_dir), ["entry_id"]
    train, test = get_or_build_train_and_test(data_dir, store, region)
    if train.isEmpty():
        return create_empty_df(spark, _IN_BAG_SCHEMA)
    with scratch_scope():
        fitted = Forest.fit(
            train, key, FEATURES, LABEL, ForestSettings(depth=None, min_leaf=1)
        )
        forest = publish_model(store, fitted, FULL_DEPTH_MODEL)
    scored = forest.predict_in_bag(
        train.unionByName(test), key, col("dataset") == TRAIN
    )
    scored = materialize(conform_to_schema(scored, _IN_BAG_SCHEMA, {LABEL: "actual"}))
    metrics = (
        error_measures(filter_by_dataset(scored, TEST))
        .select("n", "rmse", "r2")
        .first()
        .asDict()
    )
    log_metrics(
        "full-depth forest",
        **metrics,
        depth=forest.shape.depth,
        nodes=forest.shape.n_nodes,
    )
    return scored


def fit_penalised_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_rounds: int = BoostSettings.n_rounds,
    l1: float = BoostSettings.l1,
    l2: float = BoostSettings.l2,
    sample_percent: int = BoostSettings.sample_percent,
    start: float | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Fit the boosted trees, and publish each as nested JSON with the errors that remain after it.

    The arguments are those of `BoostSettings`. Without training rows there are no trees.
    """
    store = Store(spark, out_dir)
    settings = BoostSettings(n_rounds, l1, l2, sample_percent, start)
    train, test = get_or_build_train_and_test(data_dir, store, region)
    if not (n_train := train.count()):
        return create_empty_df(
            spark, f"{_TREES_SCHEMA}, train_rmse double, test_rmse double"
        )
    model = fit_boosted_trees(train, settings)
    score_and_report("boosted trees", model, test)
    tree_rows = [
        (
            tree_number,
            n_train,
            model.start,
            settings.learning_rate,
            json.dumps(model.nested(tree)),
        )
        for tree_number, tree in enumerate(model.trees, 1)
    ]
    trees = create_local_df(spark, tree_rows, _TREES_SCHEMA)
    for name, rows in ((TRAIN, train), (TEST, test)):
        curve = model.learning_curve(rows, LABEL).withColumnRenamed(
            "rmse", f"{name}_rmse"
        )
        trees = trees.join(curve, "tree", "left")
    return store.publish("boosted_trees", trees)


def residual_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    band_width: int = 10,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Publish the production forest's test residuals, binned by actual value."""
    store = Store(spark, out_dir)
    model, test = get_or_build_model_and_test_rows(data_dir, store, region)
    scored = select_actual_and_predicted(model.predict(test))
    return store.publish("residual_report", residuals_by_band(scored, band_width))


def calibration_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    band_width: int = 5,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Publish the production forest's test residuals, binned by prediction to show calibration."""
    store = Store(spark, out_dir)
    model, test = get_or_build_model_and_test_rows(data_dir, store, region)
    scored = select_actual_and_predicted(model.predict(test))
    bands = residuals_by_band(scored, band_width, of="predicted")
    return store.publish("calibration_report", bands)


def compare_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """The errors of forest, boosted trees and mean on the same rows. Publishes the forest."""
    store = Store(spark, out_dir)
    train, test = get_or_build_train_and_test(data_dir, store, region)
    samples = _build_samples(train).with_edges(FOREST_BINS, BoostSettings.bins)
    edges = samples.bin_edges(BoostSettings.bins)
    forest, boosted = run_in_parallel(
        spark,
        lambda: publish_model(store, Forest.fit_samples(samples)),
        lambda: Boosted.fit_samples(samples, edges, BoostSettings()),
    )
    return _evaluate_against_mean_baseline(
        {"forest": forest, "boosted": boosted}, train, test
    )


def _evaluate_against_mean_baseline(
    models: dict[str, Model], train: DataFrame, test: DataFrame
) -> DataFrame:
    """Compute error metrics for `models` and the mean baseline in a single scan."""
    rows = predict_mean(train.unionByName(test), train, LABEL)
    rows = rows.withColumnsRenamed({"predicted": "mean", LABEL: "actual"})
    for name, model in models.items():
        rows = model.predict(rows).withColumnRenamed("predicted", name)
    scored = rows.unpivot(
        ["dataset", "actual"], ["mean", *models], "model", "predicted"
    )
    baseline_rmse = F.max(when(col("model") == "mean", col("rmse")))
    return error_measures(scored, ["model", "dataset"]).select(
        *("model", "dataset", "n"),
        baseline_rmse.over(Window.partitionBy("dataset")).alias("baseline_rmse"),
        *("rmse", "mae", "r2"),
    )
