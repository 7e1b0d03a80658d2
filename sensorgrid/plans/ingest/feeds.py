"""Parse feed service responses into live sensor readings."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from sensorgrid.runtime import log_metrics
from sensorgrid.scope import ALL_DATES, STUDY_REGION, Dates, Region
from sensorgrid.sources.feeds import (
    explode_feed_entries,
    merge_channels,
    parse_payloads,
)
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_stream, read_raw_table
from sensorgrid.streaming.batches import ParsedSourceCache

LIVE_READINGS_TABLE = "live_readings"


def _entries(
    payloads: DataFrame, zone: str, observations: list[Observation] | None
) -> DataFrame:
    parsed = parse_payloads(payloads)
    if observations is not None:
        observations.append(Observation())
        failed_count = count_if(col("entries").isNull()).alias("failed")
        parsed = parsed.observe(
            observations[-1], count("*").alias("tried"), failed_count
        )
    return explode_feed_entries(parsed, zone)


def parse_live_readings(
    payloads: DataFrame,
    zone: str,
    dates: Dates = ALL_DATES,
    observations: list | None = None,
) -> DataFrame:
    """Parse payloads into one row of 16 measures per sensor and minute.

    If `observations` is given, an Observation counting total and failed payloads is appended to it.
    """
    return merge_channels(_entries(payloads, zone, observations).where(dates.hold()))


def landed_entries(
    data_dir: str, store: Store, zone: str, observations: list | None = None
) -> ParsedSourceCache:
    """Return a cache of the entries from all landed payloads, partitioned by entry date."""
    return ParsedSourceCache(
        read_raw_stream(store.spark, data_dir, "feed_payloads"),
        lambda payloads: _entries(
            payloads, zone, None if payloads.isStreaming else observations
        ),
        store.table("feed_entries", "local_date"),
    )


def read_readings(
    data_dir: str,
    store: Store,
    zone: str,
    dates: Dates,
    observations: list | None = None,
) -> DataFrame:
    """Read the live readings for `dates`. A persistent store avoids reparsing payloads."""
    if store.lasting:
        return merge_channels(
            landed_entries(data_dir, store, zone, observations).on(dates)
        )
    return parse_live_readings(
        read_raw_table(store.spark, data_dir, "feed_payloads"),
        zone,
        dates,
        observations,
    )


def ingest_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Write one reading per sensor and minute, merging the particle and climate channels."""
    store, observations = Store(spark, out_dir), []
    readings = read_readings(data_dir, store, region.zone, dates, observations)
    stored = store.table(LIVE_READINGS_TABLE, "local_date").replace(readings)
    totals = {
        name: sum(obs.get[name] for obs in observations) for name in ("tried", "failed")
    }
    log_metrics("feed payloads", **totals)
    return stored.drop("local_date")
