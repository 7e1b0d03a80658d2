"""Daily scoring with the production model, and site recommendations built on its summary."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sensorgrid.functions.arrays import count_positive
from sensorgrid.functions.clock import HOUR_S
from sensorgrid.models.regressors import Model
from sensorgrid.operators.grid import with_cell
from sensorgrid.operators.keyed import join_lookup
from sensorgrid.operators.neighborhood import CELL_KEY, CELL_TIME_KEY, NEIGHBOR_COLUMNS
from sensorgrid.plans.facts.live import (
    daily_table,
    fuse_absent_dates,
    read_outdoor_facts,
)
from sensorgrid.plans.facts.nightly import run_daily_ingest
from sensorgrid.plans.facts.stations import Stations
from sensorgrid.plans.features.scoring import (
    ScoringHours,
    get_latest_archive_hours,
    build_scoring_features,
)
from sensorgrid.plans.features.space_time import filter_scoring_readings
from sensorgrid.plans.geography.proximity import (
    STATIC_FEATURES_TABLE,
    STATIC_SCHEMA,
    build_static_features,
)
from sensorgrid.plans.modelling.trees import PRODUCTION_MODEL, production_model
from sensorgrid.plans.siting.maps import (
    MAP_LAYERS_TABLE,
    build_map_markers,
    read_latest_sensors,
)
from sensorgrid.plans.siting.placement import (
    answer_requests,
    score_cells,
    validate_map_requests,
)
from sensorgrid.plans.siting.summary import (
    HISTORY_TABLE,
    HISTORY_HOURS,
    merge_history,
    get_stored_hours,
    summarize_history,
)
from sensorgrid.runtime import run_in_parallel, log_metrics
from sensorgrid.scope import ALL_DATES, STUDY_REGION, Dates, Region
from sensorgrid.sources.requests import STATUS_OK
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_table

# Long enough for most of a day's late-arriving data to land.
SCORING_DELAY = timedelta(days=2)

# Prefix for the live history and output tables, so they never overwrite the archive-based ones.
LIVE_PREFIX = "live_"
CELL_SUMMARY_TABLE = "cell_summary"
SUMMARY_SCHEMA = """
    x int, y int, lat double, lon double, n_hours bigint, preds double, n_neighbors double,
    lonely_factor double, robust_lonely double"""

_SCORE_COMPONENTS = ("preds", "robust_lonely")


def hourly_predictions(model: Model, rows: DataFrame) -> DataFrame:
    """Return the prediction `preds` and the count of positive neighbors for each cell and hour."""
    return model.predict(rows).select(
        *CELL_TIME_KEY,
        col("predicted").alias("preds"),
        count_positive(NEIGHBOR_COLUMNS).alias("n_neighbors"),
    )


def read_shared_stations(
    data_dir: str, store: Store, region: Region
) -> Stations | None:
    """Read stations for all dates if both the model and static features need building, else None."""
    if store.current(PRODUCTION_MODEL) or store.current(STATIC_FEATURES_TABLE):
        return None
    return Stations.read(store.spark, data_dir, region)


def stored_static_features(
    spark: SparkSession,
    data_dir: str,
    store: Store,
    region: Region,
    dates: Dates,
    known: Stations | None = None,
) -> tuple[DataFrame, Stations]:
    """Return the static features and station reports. Missing features are built and published."""
    if store.current(STATIC_FEATURES_TABLE):
        stations = Stations.read(spark, data_dir, region, dates, store, per_day=False)
        return store.load(STATIC_FEATURES_TABLE, STATIC_SCHEMA, "csv"), stations
    static_features, stations = build_static_features(
        spark, data_dir, region, dates, known
    )
    return store.publish(STATIC_FEATURES_TABLE, static_features, "csv"), stations


def _score_and_summarize(
    data_dir: str,
    store: Store,
    region: Region,
    prefix: str,
    get_hours: Callable[[], ScoringHours],
) -> DataFrame:
    """Score new hours in the retention window, merge them into the history and publish a summary."""
    spark = store.spark
    history_table = prefix + HISTORY_TABLE
    shared_stations = read_shared_stations(data_dir, store, region)

    def build_model_input() -> tuple[DataFrame, ScoringHours, DataFrame]:
        hours = get_hours()
        scored_hours = get_stored_hours(store, history_table)
        cutoff = (
            max([*scored_hours, *hours.seconds], default=0) - HISTORY_HOURS * HOUR_S
        )
        hours = hours.where(
            lambda epoch_s: epoch_s > cutoff and epoch_s not in scored_hours
        )
        static_features, stations = stored_static_features(
            spark, data_dir, store, region, hours.dates, shared_stations
        )
        return (
            static_features,
            hours,
            build_scoring_features(static_features, stations, hours),
        )

    model, (static_features, hours, features) = run_in_parallel(
        spark,
        lambda: production_model(spark, data_dir, store, region, shared_stations),
        build_model_input,
    )
    log_metrics("scoring", new_hours=len(hours.seconds))
    history = merge_history(
        store, hourly_predictions(model, features), history_table, hours.seconds
    )
    return store.publish(
        prefix + CELL_SUMMARY_TABLE, summarize_history(history, static_features), "csv"
    )


def predict_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Run daily scoring: predict every land cell hourly and publish the seven-day summary.

    Uses the model and static features published in `out_dir`, building whichever is missing.
    Scoring is incremental and idempotent: only hours in `dates` missing from the stored history
    are scored, so daily runs, multi-day batches and reruns produce the same summary.
    """
    store = Store(spark, out_dir)

    def get_hours() -> ScoringHours:
        return get_latest_archive_hours(
            spark, data_dir, region, HISTORY_HOURS, dates, store
        )

    return _score_and_summarize(data_dir, store, region, "", get_hours)


def _get_live_scoring_hours(
    data_dir: str, store: Store, region: Region, dates: Dates
) -> ScoringHours:
    """Return the latest hours of the stored facts in `dates`, backfilling missing dates first."""

    def load_readings(date_range: Dates) -> DataFrame:
        readings = with_cell(
            filter_scoring_readings(read_outdoor_facts(store, date_range)), region.grid
        )
        # Facts are unique per sensor and minute, so `entry_id` is not needed as a tiebreaker.
        return readings.withColumn("entry_id", lit(0))

    fuse_absent_dates(data_dir, store, region, dates)
    stored_dates = [day for day in daily_table(store).dates() if day in dates]
    stored_range = Dates(stored_dates[0], stored_dates[-1]) if stored_dates else None
    return ScoringHours(load_readings, region.zone).latest(HISTORY_HOURS, stored_range)


def score_live_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    run_date: date | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Run daily production scoring: like `predict_grid`, but on the fact table, not the archive.

    Missing fact dates are backfilled first. Given a `run_date` and no `dates`, scores the single
    day `run_date - SCORING_DELAY`.
    """
    store = Store(spark, out_dir)
    if run_date and dates == ALL_DATES:
        dates = Dates(run_date - SCORING_DELAY, run_date - SCORING_DELAY)

    def get_hours() -> ScoringHours:
        return _get_live_scoring_hours(data_dir, store, region, dates)

    return _score_and_summarize(data_dir, store, region, LIVE_PREFIX, get_hours)


def publish_recommendations(
    data_dir: str, store: Store, region: Region, prefix: str = ""
) -> DataFrame:
    """Answer all map requests from the published archive summary, or live one with `LIVE_PREFIX`.

    Publishes the recommendations, map layers and rejected requests as JSON.
    """
    spark = store.spark
    summary = store.load(prefix + CELL_SUMMARY_TABLE, SUMMARY_SCHEMA, "csv")
    requests = validate_map_requests(spark, data_dir)

    def publish_sites() -> DataFrame:
        sites = answer_requests(requests, score_cells(summary, region.box), region.grid)
        enriched_sites = join_lookup(
            sites, summary.select(*CELL_KEY, *_SCORE_COMPONENTS), CELL_KEY
        ).select(
            "request_id",
            "pick",
            "n_candidates",
            *CELL_KEY,
            "lat",
            "lon",
            *_SCORE_COMPONENTS,
            "score",
            "spacing",
        )
        return store.publish(f"{prefix}recommendations", enriched_sites, "json")

    def publish_map_layers() -> None:
        sensors = read_latest_sensors(data_dir, store, region)
        emitters = read_raw_table(spark, data_dir, "emitters")
        store.publish(
            prefix + MAP_LAYERS_TABLE,
            build_map_markers(sensors, emitters, summary, region.box),
            "json",
        )

    def publish_rejected_requests() -> None:
        rejected = requests.where(col("status") != STATUS_OK).select(
            "request_id", "status"
        )
        store.publish(f"{prefix}refused_requests", rejected, "json")

    return run_in_parallel(
        spark, publish_sites, publish_map_layers, publish_rejected_requests
    )[0]


def plan_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Run end to end from raw tables: train, score the grid and recommend sites for each request."""
    store = Store(spark, out_dir)
    predict_grid(spark, data_dir, store.root, dates=dates, region=region)
    return publish_recommendations(data_dir, store, region).drop(
        *_SCORE_COMPONENTS, "spacing"
    )


def publish_live_advice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Run the daily production pipeline: ingest, score the grid and publish recommendations.

    Each stage reads the previous stage's stored output and is safe to rerun. Each site includes
    its cell's `preds` and `robust_lonely`, and the `spacing` at which it was accepted.
    """
    # Pass the root explicitly so scoring reuses the ingest output, even in a temporary directory.
    store = Store(spark, Store(spark, out_dir).root)

    def ingest_and_get_hours() -> ScoringHours:
        run_daily_ingest(spark, data_dir, store.root, dates=dates, region=region)
        return _get_live_scoring_hours(data_dir, store, region, dates)

    _score_and_summarize(data_dir, store, region, LIVE_PREFIX, ingest_and_get_hours)
    return publish_recommendations(data_dir, store, region, LIVE_PREFIX)
