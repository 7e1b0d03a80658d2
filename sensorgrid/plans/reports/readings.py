"""Reports on the raw readings archive, including duplicates and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, xxhash64

from sensorgrid.functions.clock import floor_time, local_date
from sensorgrid.functions.geo import is_valid_position
from sensorgrid.operators.profiling import (
    describe_numeric_columns,
    estimate_distinct,
    estimate_quantiles,
)
from sensorgrid.operators.temporal import hour_spine
from sensorgrid.plans.facts.archive import ARCHIVE_MEASURES
from sensorgrid.runtime import materialize
from sensorgrid.scope import STUDY_REGION, Region
from sensorgrid.sources.tables import read_raw_table

# The quartiles and the two outlier thresholds.
QUANTILES_PER_MILLE = (250, 500, 750, 995, 999)


def count_entries_per_hour(archive: DataFrame, zone: str) -> DataFrame:
    """Count distinct entries and sensors per hour over the archive's dates, zero-filling gaps."""
    counts = materialize(
        archive.groupBy(floor_time("created_at", 60).alias("hour_ts"), "sensor_id")
        .agg(count_distinct("entry_id").alias("n_entries"))
        .groupBy("hour_ts")
        .agg(F.sum("n_entries").alias("n_entries"), count("*").alias("n_sensors"))
    )
    day = local_date("hour_ts", zone)
    spine = hour_spine(
        counts.agg(F.min(day).alias("first"), F.max(day).alias("last")), zone
    )
    return spine.join(counts, "hour_ts", "left").fillna(0, ["n_entries", "n_sensors"])


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each archive measure: count, mean, standard deviation, min, max and quartiles."""
    return describe_numeric_columns(
        read_raw_table(spark, data_dir, "sensor_readings"), ARCHIVE_MEASURES
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and outlier thresholds of the air and climate measures in one pass."""
    measures = [name for name in ARCHIVE_MEASURES if name != "rssi"]
    archive = read_raw_table(spark, data_dir, "sensor_readings")
    return estimate_quantiles(archive, measures, QUANTILES_PER_MILLE)


def approx_daily_distinct(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Estimate the distinct entries, sensors and positions per day and overall, in one pass."""
    distinct_exprs = {
        "est_entries": col("entry_id"),
        "est_sensors": col("sensor_id"),
        "est_positions": when(is_valid_position(), xxhash64("lat", "lon")),
    }
    day = local_date("created_at", region.zone)
    return estimate_distinct(
        read_raw_table(spark, data_dir, "sensor_readings"), day, distinct_exprs
    )


def hourly_coverage(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Report archive entry and sensor counts on a complete hourly spine, to reveal outages."""
    return count_entries_per_hour(
        read_raw_table(spark, data_dir, "sensor_readings"), region.zone
    )
