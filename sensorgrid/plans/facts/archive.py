"""Cleaning, enrichment and queries for the historical readings used to train the models."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from sensorgrid.functions.clock import (
    SLOT_MINUTES,
    floor_time,
    local_date,
    local_hour,
    year_month,
)
from sensorgrid.functions.geo import is_valid_position
from sensorgrid.functions.numbers import finite_or_null, is_finite
from sensorgrid.operators.grid import with_cell
from sensorgrid.operators.nearest import DEGREES, Neighbors
from sensorgrid.operators.shaping import nullify_non_finite, union_all
from sensorgrid.operators.temporal import with_latest_report_time
from sensorgrid.plans.facts.live import OUTDOORS
from sensorgrid.plans.facts.stations import (
    MODEL_MONITOR_FIELDS,
    MODEL_WIND_FIELDS,
    Stations,
)
from sensorgrid.plans.ingest.feeds import parse_live_readings
from sensorgrid.plans.ingest.monitors import monitor_steps
from sensorgrid.plans.ingest.weather import read_wind
from sensorgrid.runtime import run_in_parallel, materialize
from sensorgrid.scope import CORE_BOX, STUDY_REGION, Box, Dates, Region
from sensorgrid.sources.file_spans import FileSpans
from sensorgrid.sources.store import PartitionedTable, Store
from sensorgrid.sources.tables import read_raw_table

# Target column: the particle count that the models predict.
LABEL = "um2_5"
ARCHIVE_MEASURES = (
    "um1_0",
    LABEL,
    "um10_0",
    "pm2_5_atm",
    "rssi",
    "temperature",
    "humidity",
)

_WIND_STEP_MINUTES = 5


def get_archive_file_spans(data_dir: str, store: Store, zone: str) -> FileSpans:
    """Return the index of dates covered by each archive file, persisted in `store`."""
    return FileSpans.of(data_dir, store, "sensor_readings", col("created_at"), zone)


def filter_valid_deliveries(archive_df: DataFrame, region: Region) -> DataFrame:
    """Return the region's unflagged outdoor rows with their time slot `ts`, keeping duplicates."""
    valid_df = archive_df.where(
        (col("device_loc_typ") == OUTDOORS)
        & is_finite(LABEL)
        & ~col("high_reading_flag").eqNullSafe(1)
        & region.box.holds()
    )
    ts = floor_time("created_at", SLOT_MINUTES).alias("ts")
    climate_cols = [
        finite_or_null(name).alias(name) for name in ("temperature", "humidity")
    ]
    return valid_df.select(
        "entry_id", "sensor_id", ts, "lat", "lon", LABEL, *climate_cols
    )


def deduplicate_valid_readings(archive_df: DataFrame, region: Region) -> DataFrame:
    """Deduplicate the output of `filter_valid_deliveries` and add the grid cell `x`, `y`."""
    # Duplicates are exact copies. Unlike deduplicating by key, `distinct` allows filter pushdown.
    entries_df = with_cell(
        filter_valid_deliveries(archive_df, region).distinct(), region.grid
    )
    return entries_df.select(
        "entry_id",
        "sensor_id",
        "ts",
        "lat",
        "lon",
        "x",
        "y",
        LABEL,
        "temperature",
        "humidity",
    )


def enrich_with_nearest_stations(
    readings_df: DataFrame, stations: Stations, zone: str, *, by_place: bool = False
) -> DataFrame:
    """Add wind and PM2.5 values from the nearest stations that reported on the same day.

    With `by_place`, the nearest stations are first computed and materialized per distinct location.
    """
    match_fn = stations.match_by_place if by_place else stations.match
    dated_df = readings_df.withColumn("local_date", local_date("ts", zone))
    return match_fn(dated_df).select(
        *readings_df.columns,
        *(
            "wban_number",
            col("station_distance").alias("station_km"),
            *MODEL_WIND_FIELDS,
        ),
        *("site", col("site_distance").alias("site_km"), *MODEL_MONITOR_FIELDS),
    )


def filter_outdoor_rows(
    df: DataFrame,
    time_col: str,
    box: Box,
    dates: Dates,
    hours: tuple[int, int],
    zone: str,
) -> DataFrame:
    """Return the outdoor rows within a bounding box, date range and local hour range.

    Works on any table partitioned by day or month, and prunes partitions outside `dates`. All
    ranges are inclusive.
    """
    if "local_month" in df.columns:
        df = df.where(dates.touch_month())
    outdoor_df = df.where(
        dates.hold() & box.holds() & (col("device_loc_typ") == OUTDOORS)
    )
    with_hour_df = outdoor_df.withColumn("local_hour", local_hour(time_col, zone))
    return with_hour_df.where(col("local_hour").between(*hours))


def as_of(
    left_df: DataFrame,
    time_col: str,
    reports_df: DataFrame,
    report_cols: Sequence[str],
    step_minutes: int,
    zone: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """As-of join each row to the latest same-day report time, then to the nearest report at it.

    Matching on time first means a farther station is used when the nearest has no report at that
    time. `report_cols` must start with the station ID. Reports more than `tolerance` before the
    row's time step are not matched.
    """
    materialized_df = materialize(reports_df.select("ts", "lat", "lon", *report_cols))
    candidates_df = materialized_df.withColumnRenamed("ts", "report_ts")
    with_report_ts_df, neighbors = run_in_parallel(
        left_df.sparkSession,
        lambda: with_latest_report_time(
            left_df, time_col, materialized_df, step_minutes, zone, tolerance
        ),
        lambda: Neighbors(candidates_df, report_cols, metric=DEGREES, by="report_ts"),
    )
    matched_df = neighbors.nearest(with_report_ts_df, distance="degree_distance")
    return matched_df.select(
        *left_df.columns,
        "report_ts",
        report_cols[0],
        "degree_distance",
        *report_cols[1:],
    )


def _join_entries_as_of(
    archive_df: DataFrame,
    reports_df: DataFrame,
    report_cols: Sequence[str],
    step_minutes: int,
    zone: str,
    tolerance: timedelta | None,
) -> DataFrame:
    match_cols = ("created_at", "lat", "lon")
    entries_df = (
        archive_df.where(is_valid_position()).select("entry_id", *match_cols).distinct()
    )
    return as_of(
        entries_df, "created_at", reports_df, report_cols, step_minutes, zone, tolerance
    ).drop(*match_cols)


def _overwrite_changed_partitions(
    table: PartitionedTable, source_df: DataFrame, dates: Dates
) -> None:
    """Overwrite the partitions in `dates` whose row count or checksum differs from `source_df`."""
    (partition_col,) = table.by

    def collect_partition_stats(df: DataFrame) -> set[tuple]:
        checksum = F.sum(F.hash("entry_id"))
        return set(
            map(tuple, df.groupBy(partition_col).agg(count("*"), checksum).collect())
        )

    if changed := collect_partition_stats(source_df) - collect_partition_stats(
        table.read_dates(source_df.schema, dates)
    ):
        table.overwrite(
            source_df.where(col(partition_col).isin([stats[0] for stats in changed]))
        )


def clean_readings(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Return the valid, deduplicated archive readings with their time slot and grid cell."""
    return deduplicate_valid_readings(
        read_raw_table(spark, data_dir, "sensor_readings"), region
    )


def match_stations(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Enrich each valid entry with wind and regulatory PM2.5 from the nearest reporting stations."""
    readings_df = clean_readings(spark, data_dir, region=region)
    return enrich_with_nearest_stations(
        readings_df, Stations.read(spark, data_dir, region), region.zone
    )


def query_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = CORE_BOX,
    dates: Dates = Dates(date(2019, 10, 30), date(2019, 11, 3)),
    hours: tuple[int, int] = (6, 18),
    period: str = "local_date",
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Apply `filter_outdoor_rows` to the archive, partitioned by 'local_date' or 'local_month'.

    Only the requested partitions are read, and only those with new deliveries are written.
    """
    store = Store(spark, out_dir)
    partition_dates = dates.whole_months() if period == "local_month" else dates
    if store.lasting:
        archive_df = get_archive_file_spans(data_dir, store, region.zone).read(
            partition_dates
        )
    else:
        archive_df = read_raw_table(spark, data_dir, "sensor_readings")
    dated_df = (
        archive_df.where(partition_dates.hold_instant("created_at", region.zone))
        .withColumn("local_date", local_date("created_at", region.zone))
        .withColumn("local_month", year_month("local_date"))
    )
    table = store.table(f"archive_by_{period}", period, by_place=True)
    _overwrite_changed_partitions(table, dated_df, dates)
    stored_df = table.read_dates(dated_df.schema, dates)
    filtered_df = filter_outdoor_rows(
        stored_df, "created_at", box, dates, hours, region.zone
    )
    measures = (LABEL, "temperature", "humidity")
    return nullify_non_finite(filtered_df, measures).select(
        "entry_id",
        "sensor_id",
        "created_at",
        "local_date",
        "local_hour",
        "lat",
        "lon",
        *measures,
    )


def union_archive_and_feeds(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Union the archive, which has fewer columns, with the live readings by column name."""
    base_cols = ("entry_id", "sensor_id", "ts", "lat", "lon")
    archive_df = read_raw_table(spark, data_dir, "sensor_readings").withColumnRenamed(
        "created_at", "ts"
    )
    entries_df = archive_df.select(*base_cols, *ARCHIVE_MEASURES).distinct()
    entries_df = nullify_non_finite(entries_df, ["lat", "lon", *ARCHIVE_MEASURES])
    live_df = parse_live_readings(
        read_raw_table(spark, data_dir, "feed_payloads"), region.zone
    )
    combined_df = union_all(
        entries_df.withColumn("source", lit("archive")),
        live_df.withColumn("source", lit("live")),
    )
    return combined_df.select(
        *("source", *base_cols, "um0_3", "um1_0", LABEL, "um10_0"),
        *("pm2_5_atm", "uptime", "rssi", "temperature", "humidity"),
    )


def asof_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: timedelta | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """As-of join each archive entry to the nearest of the latest same-day wind reports."""
    archive_df = read_raw_table(spark, data_dir, "sensor_readings")
    wind_df = read_wind(spark, data_dir, region)
    report_cols = ("wban_number", "wind_direction", "wind_speed")
    return _join_entries_as_of(
        archive_df, wind_df, report_cols, _WIND_STEP_MINUTES, region.zone, tolerance
    )


def asof_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: timedelta | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """As-of join each archive entry to the nearest regulatory PM2.5 at the latest same-day step."""
    archive_df = read_raw_table(spark, data_dir, "sensor_readings")
    steps_df = monitor_steps(
        read_raw_table(spark, data_dir, "monitor_records"), region.zone
    )
    report_cols = ("site", "monitor_pm25", "aqi")
    return _join_entries_as_of(
        archive_df, steps_df, report_cols, SLOT_MINUTES, region.zone, tolerance
    )
