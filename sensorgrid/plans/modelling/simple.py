"""Interpretable models: the mean baseline, linear regression and k-nearest neighbours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sensorgrid.functions.arrays import array_to_columns
from sensorgrid.functions.numbers import round_float_noise
from sensorgrid.models.metrics import error_measures, predict_mean
from sensorgrid.models.nearest_readings import NearestReadings
from sensorgrid.models.regressors import Linear
from sensorgrid.operators.ranking import trim_above_quantile
from sensorgrid.operators.sampling import DEV, TRAIN, split_by_group
from sensorgrid.plans.facts.archive import LABEL, clean_readings
from sensorgrid.plans.features.datasets import filter_by_dataset, with_dataset_split
from sensorgrid.plans.features.space_time import with_calendar_features
from sensorgrid.plans.features.training import FEATURES, read_train_and_test
from sensorgrid.plans.modelling.trees import select_actual_and_predicted
from sensorgrid.runtime import materialize, log_metrics, create_local_df
from sensorgrid.scope import STUDY_REGION, Region
from sensorgrid.sources.store import Store

HOUR_FLAGS = [f"hour_{hour}" for hour in range(24)]
DAY_FLAGS = [f"day_{day}" for day in range(7)]

# A feature counts as selected by the lasso if its absolute coefficient exceeds this threshold.
SELECTION_THRESHOLD = 0.01

NEAREST_READINGS_MODEL = "nearest_readings_model"

# The nearest-readings model excludes readings at or above this quantile.
SPIKE_QUANTILE = 0.995


def fit_linear_coefficients(
    train: DataFrame, features: Sequence[str], l1: float = 0.0
) -> DataFrame:
    """Fit a linear model and return each `term`, its `coefficient` and the training row count."""
    model = Linear.fit(train, features, LABEL, l1)
    n_train = train.count()
    terms = [(*term, n_train) for term in model.coefficients()]
    return create_local_df(
        train.sparkSession, terms, "term string, coefficient double, n_train bigint"
    )


def hold_out_sensors(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings by sensor into training and dev sets, excluding high outliers."""
    entries = materialize(
        readings.select("entry_id", "sensor_id", "ts", "lat", "lon", LABEL)
    )
    trimmed = trim_above_quantile(
        split_by_group(entries, "sensor_id"), LABEL, SPIKE_QUANTILE
    )
    return filter_by_dataset(trimmed, TRAIN), filter_by_dataset(trimmed, DEV)


def baseline_metrics(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Compute all error metrics per dataset for a baseline that predicts the training mean."""
    readings = with_dataset_split(clean_readings(spark, data_dir, region=region))
    labels = materialize(readings.select("dataset", LABEL))
    scored = select_actual_and_predicted(
        predict_mean(labels, filter_by_dataset(labels, TRAIN), LABEL), "dataset"
    )
    return error_measures(scored, ["dataset", "predicted"]).select(
        *("dataset", "n", "predicted", "mse", "rmse", "mae"),
        *(round_float_noise("r2").alias("r2"), "msle", "mape"),
    )


def train_least_squares(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Fit ordinary least squares as an interpretable virtual sensor and return its coefficients."""
    train, _ = read_train_and_test(spark, data_dir, region)
    return fit_linear_coefficients(train, FEATURES)


def lasso_feature_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    l1: float = 0.1,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Select features, including hour and weekday flags, with an L1-regularised linear model."""
    train, _ = read_train_and_test(spark, data_dir, region)
    flags = [
        *array_to_columns("hour_flags", HOUR_FLAGS),
        *array_to_columns("day_flags", DAY_FLAGS),
    ]
    rows = with_calendar_features(train, region.zone).select(LABEL, *FEATURES, *flags)
    is_selected = (col("term") != "intercept") & (
        F.abs("coefficient") > SELECTION_THRESHOLD
    )
    terms = fit_linear_coefficients(rows, [*FEATURES, *HOUR_FLAGS, *DAY_FLAGS], l1)
    return terms.select("term", "coefficient", is_selected.alias("selected"), "n_train")


def knn_virtual_sensor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 32,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Fit and publish the k-nearest-neighbours model, then score the held-out sensors."""
    train, dev = hold_out_sensors(clean_readings(spark, data_dir, region=region))
    model = NearestReadings.fit(train, LABEL, k)
    Store(spark, out_dir).publish_with(NEAREST_READINGS_MODEL, model.save)
    scored = materialize(
        select_actual_and_predicted(model.predict(dev), "entry_id", "sensor_id")
    )
    log_metrics(
        "nearest readings",
        **error_measures(scored).select("n", "mse", "r2").first().asDict(),
    )
    return scored


def knn_k_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    ks: Sequence[int] = (1, 2, 4, 8, 16, 32, 64, 128),
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Compute error metrics on held-out sensors for each number of neighbours in `ks`."""
    train, dev = hold_out_sensors(clean_readings(spark, data_dir, region=region))
    scored = select_actual_and_predicted(
        NearestReadings.fit(train, LABEL, max(ks)).sweep(dev, ks), "k"
    )
    metrics = error_measures(scored.dropna(subset="predicted"), ["k"])
    k_values = create_local_df(spark, [(k,) for k in ks], "k int")
    return (
        k_values.join(metrics, "k", "left")
        .fillna(0, ["n"])
        .select("k", "n", "mse", "r2")
    )
