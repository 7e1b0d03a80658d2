"""Ingest regulatory monitor deliveries into hourly tables and ten-minute PM2.5 series."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, explode

from sensorgrid.functions.clock import add_minutes, local_date
from sensorgrid.operators.keyed import first_per_key
from sensorgrid.operators.temporal import upsample_hours
from sensorgrid.scope import ALL_DATES, STUDY_REGION, Dates, Region
from sensorgrid.sources.monitors import (
    HOUR_KEY,
    clean_monitor_records,
    deduplicate_monitor_hours,
)
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_stream, read_raw_table
from sensorgrid.streaming.batches import ParsedSourceCache

MONITOR_STEPS_TABLE = "monitor_steps"
PM25_PARAMETER = "PM2.5"
INTERPOLATED_MEASURES = ("monitor_pm25", "raw_concentration", "aqi")
SITE_DETAILS = ("unit", "agency_name", "full_aqs_code", "intl_aqs_code")


def extract_pm25_deliveries(records: DataFrame, zone: str) -> DataFrame:
    """Return one row per PM2.5 delivery and `local_date` it affects. Supports streaming input.

    A midnight record is also the previous day's last interpolation point, so each day can be built
    independently.
    """
    deliveries = clean_monitor_records(
        records.where(col("pollutant") == PM25_PARAMETER), zone
    )
    affected_dates = array(
        local_date("ts", zone), local_date(add_minutes("ts", -1), zone)
    )
    return deliveries.withColumn("local_date", explode(array_distinct(affected_dates)))


def interpolate_deliveries(
    deliveries: DataFrame, sites: DataFrame, zone: str, max_gap: timedelta | None = None
) -> DataFrame:
    """Upsample each hour's first PM2.5 delivery to ten-minute steps, with `sites` coordinates."""
    hourly = (
        first_per_key(deliveries, [*HOUR_KEY, "local_date"], "record_id")
        .drop("lat", "lon")
        .join(sites.select("site", "lat", "lon"), "site")
        .withColumnRenamed("concentration", "monitor_pm25")
    )
    steps = upsample_hours(
        hourly, ["site", "local_date"], INTERPOLATED_MEASURES, max_gap=max_gap
    )
    return steps.where(local_date("ts", zone) == col("local_date")).select(
        "site",
        "ts",
        "local_date",
        "lat",
        "lon",
        *INTERPOLATED_MEASURES,
        "category",
        "added",
        *SITE_DETAILS,
    )


def monitor_steps(
    records: DataFrame,
    zone: str,
    dates: Dates = ALL_DATES,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Build a ten-minute PM2.5 series for each site, interpolated within each local day.

    Each site's coordinates come from its first record.
    """
    records = records.where(col("pollutant") == PM25_PARAMETER)
    sites = first_per_key(clean_monitor_records(records, zone), ["site"], "record_id")
    start, end = dates.instants(zone)
    if start:
        records = records.where(col("utc") >= start)
    if end:
        records = records.where(col("utc") < end + timedelta(hours=1))
    deliveries = extract_pm25_deliveries(records, zone).where(dates.hold())
    return interpolate_deliveries(deliveries, sites, zone, max_gap)


def ingest_pm25_deliveries(data_dir: str, store: Store, zone: str) -> ParsedSourceCache:
    """Return a cache of the PM2.5 deliveries from all landed records, partitioned by date."""
    return ParsedSourceCache(
        read_raw_stream(store.spark, data_dir, "monitor_records"),
        partial(extract_pm25_deliveries, zone=zone),
        store.table("particle_deliveries", "local_date"),
    )


def update_site_table(store: Store, delivery_cache: ParsedSourceCache) -> DataFrame:
    """Add new batches to the small site table and return each site's first recorded coordinates."""
    table = store.table("monitor_sites", "batch_id")
    new_rows = delivery_cache.except_batches(table.names_under(()))
    new_rows = new_rows.select("site", "lat", "lon", "record_id", "batch_id")
    table.overwrite(first_per_key(new_rows, ["site", "batch_id"], "record_id"))
    return first_per_key(table.read(new_rows.schema), ["site"], "record_id").select(
        "site", "lat", "lon"
    )


def read_monitor_steps(
    spark: SparkSession,
    data_dir: str,
    zone: str,
    dates: Dates = ALL_DATES,
    store: Store | None = None,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Build the monitor steps from `data_dir`. A persistent store avoids scanning other dates."""
    if store and store.lasting and dates != ALL_DATES:
        delivery_cache = ingest_pm25_deliveries(data_dir, store, zone)
        return interpolate_deliveries(
            delivery_cache.on(dates),
            update_site_table(store, delivery_cache),
            zone,
            max_gap,
        )
    return monitor_steps(
        read_raw_table(spark, data_dir, "monitor_records"), zone, dates, max_gap
    )


def ingest_monitors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fmt: str = "parquet",
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Append new hourly records from Parquet, JSON or CSV to the monthly partitions."""
    hourly = deduplicate_monitor_hours(
        read_raw_table(spark, data_dir, "monitor_records", fmt), region.zone
    )
    table = Store(spark, out_dir).table("monitor_hours", "local_month")
    table.append_new(hourly, HOUR_KEY)
    return table.read(hourly.schema)


def interpolate_monitors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    max_gap: timedelta | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Upsample hourly regulatory PM2.5 to the sensors' ten-minute steps and write the result.

    If `max_gap` is set, longer gaps between known values are not interpolated.
    """
    store = Store(spark, out_dir)
    steps = read_monitor_steps(spark, data_dir, region.zone, dates, store, max_gap)
    stored = store.table(MONITOR_STEPS_TABLE, "local_date").replace(steps)
    return stored.drop("local_date", *SITE_DETAILS)
