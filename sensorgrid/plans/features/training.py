"""The training table: a label and 32 features for every plausible reading in the archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from sensorgrid.functions import ColumnOrName
from sensorgrid.functions.clock import local_date, year_month
from sensorgrid.functions.wind import wind_vector
from sensorgrid.operators.imputation import fill_with_timestamp_mean, fill_with_mean
from sensorgrid.operators.neighborhood import (
    CELL_TIME_KEY,
    NEIGHBOR_COLUMNS,
    with_leave_one_out_means,
)
from sensorgrid.operators.profiling import compute_slot_fill_rates
from sensorgrid.operators.rasters import Rasters
from sensorgrid.operators.sampling import TEST, TRAIN, split_label
from sensorgrid.operators.shaping import require_non_null, within_bounds
from sensorgrid.plans.facts.archive import (
    LABEL,
    enrich_with_nearest_stations,
    deduplicate_valid_readings,
)
from sensorgrid.plans.facts.stations import Stations
from sensorgrid.plans.features.datasets import filter_by_dataset
from sensorgrid.plans.geography.terrain import (
    TERRAIN_FEATURES,
    read_terrain,
    with_terrain_features,
)
from sensorgrid.runtime import run_in_parallel, materialize, log_metrics
from sensorgrid.scope import ALL_DATES, STUDY_REGION, Dates, Region
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_table

# Model input columns, in order.
CONDITION_FEATURES = ("monitor_pm25", "humidity", "temperature", "wind_x", "wind_y")
BASE_FEATURES = (*CONDITION_FEATURES, *TERRAIN_FEATURES)
FEATURES = (*BASE_FEATURES, *NEIGHBOR_COLUMNS)

# Only readings within these exclusive bounds are used for training.
PLAUSIBLE_BOUNDS = {
    "temperature": (-20, 120),
    "humidity": (None, 100),
    LABEL: (None, 200),
}

_FEATURES_DDL = ", ".join(
    f"{name} {'int' if name in TERRAIN_FEATURES else 'double'}" for name in FEATURES
)
_TABLE = "training_table"
_TABLE_SCHEMA = f"entry_id bigint, ts timestamp, {LABEL} double, {_FEATURES_DDL}"
_SPLIT_SCHEMA = f"{_TABLE_SCHEMA}, dataset string, monitor_filled boolean"


def filter_plausible_readings(enriched: DataFrame, zone: str) -> DataFrame:
    """Keep the enriched readings suitable for training and add the local month and wind vector."""
    return (
        enriched.where(
            within_bounds(PLAUSIBLE_BOUNDS) & ~col("sys_maint_reqd").eqNullSafe(True)
        )
        .withColumns(
            wind_vector() | {"local_month": year_month(local_date("ts", zone))}
        )
        .select(
            *("entry_id", "sensor_id", "ts", "local_month", "lat", "lon", "x", "y"),
            *(LABEL, "temperature", "humidity", "monitor_pm25", "wind_x", "wind_y"),
        )
    )


def read_extract(
    spark: SparkSession,
    data_dir: str,
    region: Region,
    dates: Dates = ALL_DATES,
    store: Store | None = None,
    stations: Stations | None = None,
) -> DataFrame:
    """Extract plausible readings from the raw tables, reusing `stations` if provided."""
    archive = read_raw_table(spark, data_dir, "sensor_readings")
    readings = deduplicate_valid_readings(
        archive.where(dates.hold_instant("created_at", region.zone)), region
    )
    stations = stations or Stations.read(spark, data_dir, region, dates, store)
    enriched = enrich_with_nearest_stations(
        readings, stations, region.zone, by_place=True
    )
    return filter_plausible_readings(enriched, region.zone)


def _read_extract_and_terrain(
    spark: SparkSession,
    data_dir: str,
    region: Region,
    dates: Dates,
    store: Store | None,
    stations: Stations | None = None,
) -> tuple[DataFrame, Rasters]:
    extract, terrain = run_in_parallel(
        spark,
        lambda: materialize(
            read_extract(spark, data_dir, region, dates, store, stations)
        ),
        lambda: read_terrain(spark, data_dir),
    )
    return extract, terrain


def _with_base_features(extract: DataFrame, terrain: Rasters) -> DataFrame:
    return fill_with_timestamp_mean(
        with_terrain_features(extract, terrain), ["monitor_pm25"], fit_on=extract
    )


def with_features(extract: DataFrame, terrain: Rasters) -> DataFrame:
    """Add all features to a materialized extract.

    Features depend only on rows with the same `ts`, so months can be processed independently.
    """
    # Run the lookups first, while the rows are still narrow.
    df = with_leave_one_out_means(
        _with_base_features(extract, terrain), LABEL, stored=extract
    )
    return df.select(*extract.columns, *NEIGHBOR_COLUMNS, *TERRAIN_FEATURES)


def read_base_rows(spark: SparkSession, data_dir: str, region: Region) -> DataFrame:
    """Read the extract, add terrain and impute missing monitor PM2.5 with the time slot mean."""
    extract, terrain = _read_extract_and_terrain(
        spark, data_dir, region, ALL_DATES, None
    )
    return _with_base_features(extract, terrain)


def read_training_rows(
    spark: SparkSession,
    data_dir: str,
    region: Region,
    dates: Dates = ALL_DATES,
    store: Store | None = None,
    stations: Stations | None = None,
) -> DataFrame:
    """Build the extract from the raw tables in `data_dir` and add all features."""
    return with_features(
        *_read_extract_and_terrain(spark, data_dir, region, dates, store, stations)
    )


def split_and_impute(
    df: DataFrame,
    split_key: ColumnOrName = "entry_id",
    kept: Sequence[str] = ("entry_id", "ts"),
    *,
    are_stored: bool = False,
) -> DataFrame:
    """Assign rows to 'train' or 'test' and impute remaining PM2.5 nulls with the training mean.

    The rows are read more than once, so they are materialized. Set `are_stored` to skip this if
    the input is already materialized.
    """
    metadata_cols = {
        "dataset": split_label(split_key, {TRAIN: 8, TEST: 2}),
        "monitor_filled": col("monitor_pm25").isNull(),
    }
    split_df = df.withColumns(metadata_cols).select(
        *kept, *metadata_cols, LABEL, *FEATURES
    )
    split_df = split_df if are_stored else materialize(split_df)
    return fill_with_mean(
        split_df, ["monitor_pm25"], fit_on=filter_by_dataset(split_df, TRAIN)
    )


def read_train_and_test(
    spark: SparkSession, data_dir: str, region: Region, stations: Stations | None = None
) -> tuple[DataFrame, DataFrame]:
    """Build the train and test sets from the raw tables in `data_dir`."""
    df = split_and_impute(
        read_training_rows(spark, data_dir, region, stations=stations)
    )
    return filter_by_dataset(df, TRAIN), filter_by_dataset(df, TEST)


def get_or_build_train_and_test(
    data_dir: str, store: Store, region: Region, stations: Stations | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load the published train and test sets if both exist, else build them from the raw tables."""
    if store.current(TRAIN) and store.current(TEST):
        return store.load(TRAIN, _SPLIT_SCHEMA), store.load(TEST, _SPLIT_SCHEMA)
    return read_train_and_test(store.spark, data_dir, region, stations)


def publish_split(
    store: Store, df: DataFrame, prefix: str = ""
) -> tuple[DataFrame, DataFrame]:
    """Publish the train and test sets as separate tables, failing if any feature is null."""
    validated = require_non_null(df, FEATURES)
    train, test = run_in_parallel(
        store.spark,
        lambda: store.publish(prefix + TRAIN, filter_by_dataset(validated, TRAIN)),
        lambda: store.publish(prefix + TEST, filter_by_dataset(validated, TEST)),
    )
    return train, test


def training_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Write the plausible readings, with wind vectors, for each month that overlaps `dates`."""
    store = Store(spark, out_dir)
    observation = Observation()
    extract = read_extract(spark, data_dir, region, dates.whole_months(), store)
    table = store.table("training_extract", "local_month")
    written = table.replace(extract.observe(observation, count("*").alias("rows")))
    log_metrics("training extract", **observation.get)
    return written


def training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Write or overwrite the training table's monthly partitions that overlap `dates`."""
    store = Store(spark, out_dir)
    df = read_training_rows(spark, data_dir, region, dates.whole_months(), store)
    table = store.table(_TABLE, "local_month")
    written = table.replace(
        df.select("entry_id", "ts", LABEL, *FEATURES, "local_month")
    )
    return written.drop("local_month")


def train_test_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Publish train and test tables, split 80/20, with no null features.

    The source is the training table in `out_dir` if it exists, otherwise the raw tables.
    Training and evaluation jobs with the same `out_dir` then reuse the published tables.
    """
    store = Store(spark, out_dir)
    table = store.table(_TABLE, "local_month")
    if table.dates():
        df = table.read(_TABLE_SCHEMA)
    else:
        df = read_training_rows(spark, data_dir, region)
    train, test = publish_split(store, split_and_impute(df))
    return train.unionByName(test).drop("ts")


def neighbor_slot_fill(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Compute the fill rate of each neighbour feature in the training table."""
    extract = materialize(
        read_extract(spark, data_dir, region).select(*CELL_TIME_KEY, LABEL)
    )
    return compute_slot_fill_rates(
        with_leave_one_out_means(extract, LABEL), NEIGHBOR_COLUMNS
    )
