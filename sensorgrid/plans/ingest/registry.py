"""Build the registry of sensor locations and status from polls of the sensor list."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from sensorgrid.functions.clock import SLOT_MINUTES, floor_time, from_epoch, local_date
from sensorgrid.functions.text import surrogate_key
from sensorgrid.operators.keyed import Dimension, first_per_key, last_per_key
from sensorgrid.operators.temporal import get_date_range, latest_date_as_of
from sensorgrid.runtime import log_metrics
from sensorgrid.scope import ALL_DATES, STUDY_REGION, Dates, Region
from sensorgrid.sources.file_spans import FileSpans
from sensorgrid.sources.snapshots import (
    STAT_MEAN_COLUMNS,
    STAT_TIME_COLUMNS,
    TEXT_MEASURES,
    flatten_snapshots,
    parse_poll_time,
    filter_by_poll_dates,
)
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import (
    repartition_small_scan,
    read_raw_stream,
    read_raw_table,
)
from sensorgrid.streaming.batches import ParsedSourceCache

REGISTRY_TABLE = "registry"
FLAGS = ("high_reading_flag", "a_h", "hidden")
CHANNELS = ("primary_id", "primary_read_key", "secondary_id", "secondary_read_key")


def _parse_boolean_flag(name: str) -> Column:
    return when(col(name).isin("true", "false"), col(name) == "true").alias(name)


def dated_snapshots(snapshots: DataFrame, zone: str) -> DataFrame:
    """Flatten the snapshots and add their local `poll_date`. Supports streaming input."""
    return flatten_snapshots(snapshots).withColumn(
        "poll_date", local_date("poll_ts", zone)
    )


def filter_same_day_reports(snapshots: DataFrame, zone: str) -> DataFrame:
    """Keep the records whose `last_seen` falls on the same `local_date` as the poll.

    This excludes stale sensors, which remain listed months after they stop reporting.
    """
    parsed = snapshots.withColumn("last_seen", from_epoch("last_seen"))
    dated = parsed.withColumn("local_date", local_date("last_seen", zone))
    return dated.where(col("local_date") == local_date(parse_poll_time(), zone))


def build_registry_records(
    snapshots: DataFrame, region: Region, dates: Dates = ALL_DATES
) -> DataFrame:
    """Return the region's same-day records with slot `ts` and boolean flags, keeping duplicates."""
    in_region = filter_by_poll_dates(snapshots, dates, region.zone).where(
        region.box.holds()
    )
    return filter_same_day_reports(in_region, region.zone).select(
        "record_id",
        "sensor_id",
        "parent_id",
        "local_date",
        floor_time("last_seen", SLOT_MINUTES).alias("ts"),
        "sensor_name",
        "device_loc_typ",
        "lat",
        "lon",
        _parse_boolean_flag("hidden"),
        _parse_boolean_flag("a_h"),
        (col("high_reading_flag") == 1).alias("high_reading_flag"),
        (col("is_owner") == 1).alias("is_owner"),
        *CHANNELS,
    )


def ingest_polls(data_dir: str, store: Store, region: Region) -> ParsedSourceCache:
    """Return a cache of the registry records from all landed polls, partitioned by date."""
    return ParsedSourceCache(
        read_raw_stream(store.spark, data_dir, "sensor_snapshots"),
        partial(build_registry_records, region=region),
        store.table("registry_records", "local_date"),
    )


def deduplicate_registry_states(records: DataFrame) -> DataFrame:
    """Keep the first record of each distinct state and add a hash of its two read keys."""
    state_columns = [name for name in records.columns if name != "record_id"]
    deduplicated = first_per_key(records, state_columns, "record_id")
    return deduplicated.withColumn(
        "sensor_hash", surrogate_key("primary_read_key", "secondary_read_key")
    )


def first_record_per_sensor_day(registry: DataFrame) -> DataFrame:
    """Return the first record for each sensor and day."""
    return first_per_key(registry, ["sensor_id", "local_date"], "record_id")


def aggregate_slot_flags(registry: DataFrame) -> DataFrame:
    """Aggregate the flags per sensor and time slot, with precedence true > false > null."""
    slots = registry.groupBy("sensor_id", "ts", "local_date")
    return slots.agg(*[F.max(flag).alias(flag) for flag in FLAGS])


def find_latest_registry_date(
    snapshots: DataFrame, region: Region, up_to: date | None = None
) -> date | None:
    """Find the latest date with a registry record, searching backwards from the latest poll."""
    polls = (
        filter_by_poll_dates(snapshots, Dates(last=up_to), region.zone)
        .select("file_name")
        .distinct()
    )
    date_range = get_date_range(polls, parse_poll_time(), region.zone)
    for dates in date_range.reaching_back(1) if date_range else ():
        (latest_date,) = (
            build_registry_records(snapshots, region, dates)
            .agg(F.max("local_date"))
            .first()
        )
        if latest_date:
            return latest_date
    return None


def read_recent_polls(data_dir: str, store: Store, region: Region) -> DataFrame:
    """Read polls covering the latest registry date. A persistent store skips older files."""
    if store.lasting:
        file_spans = FileSpans.of(
            data_dir, store, "sensor_snapshots", parse_poll_time(), region.zone
        )
        date_range = file_spans.dates(ALL_DATES)
        for dates in date_range.reaching_back(1) if date_range else ():
            polls = filter_by_poll_dates(file_spans.read(dates), dates, region.zone)
            if not build_registry_records(polls, region).isEmpty():
                return polls
    return read_raw_table(store.spark, data_dir, "sensor_snapshots")


def get_latest_records(snapshots: DataFrame) -> DataFrame:
    """Return the latest record for every sensor that was ever listed."""
    return last_per_key(snapshots, ["sensor_id"], "record_id")


def ingest_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Write the polls to a typed table partitioned by poll date, with flattened statistics."""
    polls = repartition_small_scan(read_raw_table(spark, data_dir, "sensor_snapshots"))
    records = dated_snapshots(
        filter_by_poll_dates(polls, dates, region.zone), region.zone
    )
    observation = Observation()
    unreadable_count = count_if(~col("stats_readable")).alias("unreadable_stats")
    records = records.observe(
        observation, count("*").alias("records"), unreadable_count
    )
    stored = Store(spark, out_dir).table("snapshots", "poll_date").replace(records)
    log_metrics("snapshots ingested", **observation.get)
    identity_columns = ("record_id", "sensor_id", "poll_ts", "last_seen", "lat", "lon")
    return stored.select(
        *identity_columns,
        *TEXT_MEASURES,
        *STAT_MEAN_COLUMNS.values(),
        *STAT_TIME_COLUMNS.values(),
    )


def consolidate_registry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Write each sensor's distinct positions, channels and flags per ten-minute slot, by date."""
    records = build_registry_records(
        read_raw_table(spark, data_dir, "sensor_snapshots"), region, dates
    )
    return (
        Store(spark, out_dir)
        .table(REGISTRY_TABLE, "local_date")
        .replace(deduplicate_registry_states(records))
    )


def latest_registry(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Return the sensors in the latest daily registry as of each map request date."""
    snapshots = read_raw_table(spark, data_dir, "sensor_snapshots")
    requests = read_raw_table(spark, data_dir, "map_requests")
    request_dates = requests.select(
        local_date("requested_at", region.zone).alias("as_of")
    )
    first_date, last_date = request_dates.agg(F.min("as_of"), F.max("as_of")).first()
    date_range = Dates(
        find_latest_registry_date(snapshots, region, first_date) or first_date,
        last_date,
    )
    records = build_registry_records(snapshots, region, date_range)
    date_lookup = Dimension.of(
        latest_date_as_of(request_dates, records).withColumnRenamed(
            "latest", "local_date"
        )
    )
    unmatched = date_lookup.rows.where(col("local_date").isNull()).collect()
    log_metrics(
        "days without a registry", dates=sorted(str(row.as_of) for row in unmatched)
    )
    sensors = date_lookup.attach(
        first_record_per_sensor_day(records), ["local_date"], "inner"
    )
    registry_date = col("local_date").alias("registry_date")
    return sensors.select(
        "as_of", "sensor_id", registry_date, "sensor_name", "lat", "lon"
    )
