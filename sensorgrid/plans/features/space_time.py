"""Spatial and temporal features for readings and grid cells."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct

from sensorgrid.functions import clock
from sensorgrid.functions.arrays import count_positive, isolation_score, one_hot
from sensorgrid.functions.text import composite_id
from sensorgrid.operators.neighborhood import (
    CELL_TIME_KEY,
    NEIGHBOR_COLUMNS,
    RING_COLUMNS,
    aggregate_by_cell,
    compute_neighbor_means,
    with_lagged_ring_means,
)
from sensorgrid.operators.sampling import TRAIN
from sensorgrid.plans.facts.archive import LABEL, clean_readings
from sensorgrid.plans.features.datasets import filter_by_dataset, with_dataset_split
from sensorgrid.runtime import materialize
from sensorgrid.scope import STUDY_REGION, Region

# Readings at or above this particle count are excluded from scoring.
MAX_SCORING_READING = 300

# Reference time for elapsed minutes (a local midnight).
TIME_ORIGIN = datetime(2019, 9, 1, 7, tzinfo=UTC)


def filter_scoring_readings(readings: DataFrame) -> DataFrame:
    """Keep plausible readings in each hour's first time slot. Others are dropped, not averaged."""
    return readings.where(
        clock.is_on_the_hour("ts") & (col(LABEL) < MAX_SCORING_READING)
    )


def with_calendar_features(readings: DataFrame, zone: str) -> DataFrame:
    """Add the local hour and weekday of `ts`, as integers and as one-hot arrays."""
    calendar_cols = {
        "local_hour": clock.local_hour("ts", zone),
        "wkday": clock.weekday(clock.local_date("ts", zone)),
    }
    one_hot_cols = {
        "hour_flags": one_hot("local_hour", 24),
        "day_flags": one_hot("wkday", 7),
    }
    return readings.withColumns(calendar_cols).withColumns(one_hot_cols)


def cell_time_means(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Compute the mean reading, entry count and distinct sensor count per cell and time slot."""
    return (
        clean_readings(spark, data_dir, region=region)
        .groupBy(*CELL_TIME_KEY)
        .agg(
            avg(LABEL).alias("mean_um2_5"),
            count("*").alias("n_entries"),
            count_distinct("sensor_id").alias("n_sensors"),
        )
    )


def neighbor_vectors(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Compute hourly 5x5 neighbourhood means and an isolation score for each cell near a sensor."""
    readings = filter_scoring_readings(clean_readings(spark, data_dir, region=region))
    return (
        compute_neighbor_means(aggregate_by_cell(readings, LABEL))
        .where(region.grid.has_cell())
        .withColumn("n_neighbors", count_positive(NEIGHBOR_COLUMNS))
        .withColumn("lonely_factor", isolation_score("n_neighbors"))
    )


def lagged_neighbor_ring(
    spark: SparkSession,
    data_dir: str,
    *,
    lags: Sequence[int] = (0, 1),
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Compute the 24 neighbouring cell means per reading and lag, using training rows only."""
    readings = clean_readings(spark, data_dir, region=region)
    entries = materialize(readings.select("entry_id", *CELL_TIME_KEY, LABEL))
    train = filter_by_dataset(with_dataset_split(entries), TRAIN)
    return with_lagged_ring_means(entries, train, LABEL, lags).select(
        "entry_id", "lag_steps", *RING_COLUMNS
    )


def calendar_features(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Return the time keys and calendar features of each reading, for exports and models."""
    slot = clock.slot_number("ts")
    return with_calendar_features(
        clean_readings(spark, data_dir, region=region), region.zone
    ).select(
        "entry_id",
        clock.to_numeric_time("ts", region.zone).alias("created"),
        clock.format_time("ts", "slashed", region.zone).alias("created_text"),
        *("local_hour", "wkday", "hour_flags", "day_flags"),
        slot.alias("slot"),
        composite_id(slot, "x", "y").alias("space_time_id"),
        clock.minutes_since("ts", TIME_ORIGIN).alias("minutes_since"),
    )
