"""Streaming updates to the fact table, handling arbitrarily late data from any source."""

from collections import Counter
from contextlib import ExitStack
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_xor,
    explode,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from sensorgrid.functions.clock import add_minutes, local_date, local_hour
from sensorgrid.operators.shaping import union_all
from sensorgrid.plans.facts.live import FACT_KEY, Registry, fuse, read_context
from sensorgrid.plans.facts.stations import Stations
from sensorgrid.plans.ingest.addresses import POSITION
from sensorgrid.plans.ingest.registry import build_registry_records
from sensorgrid.plans.ingest.weather import parse_dated_reports
from sensorgrid.runtime import materialize, log_metrics, scratch_scope, create_local_df
from sensorgrid.scope import STUDY_REGION, Dates, Region
from sensorgrid.sources.feeds import (
    explode_feed_entries,
    merge_channels,
    parse_payloads,
)
from sensorgrid.sources.schemas import FACT_SCHEMA
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import MAX_BATCH_BYTES, read_raw_stream
from sensorgrid.streaming.batches import BatchMergeLog, for_each_batch

LIVE_FACTS_TABLE = "live_facts"

_HOUR_COLUMNS = ("local_date", "local_hour")
_CHECKSUM_SCHEMA = "local_date date, local_hour int, checksum bigint"
_POSITION_SCHEMA = "local_date date, lat double, lon double"

HourKey = tuple[date, int]


def _read_source_updates(
    spark: SparkSession, data_dir: str, region: Region, batch_bytes: int
) -> DataFrame:
    """Stream feed entries with their local hour, unioned with change markers from other sources.

    A marker is an affected date, the position of a new address (`addressed`), or a flag for a
    station catalog update (`catalogued`).
    """
    zone = region.zone
    payloads = read_raw_stream(
        spark, data_dir, "feed_payloads", batch_bytes=batch_bytes
    )
    entries = explode_feed_entries(parse_payloads(payloads), zone)
    # A midnight record is also the last interpolation anchor for the previous day.
    affected_days = array(
        local_date("utc", zone), local_date(add_minutes("utc", -60), zone)
    )
    dated_streams = [
        build_registry_records(
            read_raw_stream(spark, data_dir, "sensor_snapshots"), region
        ),
        parse_dated_reports(read_raw_stream(spark, data_dir, "weather_lines"), zone),
        read_raw_stream(spark, data_dir, "monitor_records").withColumn(
            "local_date", explode(affected_days)
        ),
    ]
    entries_with_hour = entries.withColumn("local_hour", local_hour("ts", zone))
    return union_all(
        entries_with_hour,
        *(stream.select("local_date").dropna() for stream in dated_streams),
        read_raw_stream(spark, data_dir, "addresses").select(
            struct(*POSITION).alias("addressed")
        ),
        read_raw_stream(spark, data_dir, "station_lines").select(
            lit(True).alias("catalogued")
        ),
    )


def _compute_context_checksums(
    registry: Registry, stations: Stations, zone: str
) -> Counter[HourKey]:
    """Compute a per-hour checksum of all non-feed inputs to the fact table.

    A station is included only on dates when it is the nearest station to at least one sensor.
    """

    def hash_rows(df: DataFrame, hour: Column) -> DataFrame:
        return df.select(
            "local_date", hour.alias("hour"), xxhash64(to_json(struct("*")))
        )

    assignments = stations.assign(registry.sensors.rows).drop(
        "station_distance", "site_distance"
    )
    assignments = materialize(assignments)
    hourly_dfs = [registry.flags]
    for network in (stations.wind, stations.monitors):
        reports = network.reports.rows.withColumn("local_date", local_date("ts", zone))
        assigned_stations = assignments.select("local_date", network.key).distinct()
        hourly_dfs.append(
            reports.join(assigned_stations, assigned_stations.columns, "left_semi")
        )
    hash_dfs = [hash_rows(assignments, lit(None).cast("int"))]
    hash_dfs += [hash_rows(df, local_hour("ts", zone)) for df in hourly_dfs]
    grouped_hashes = union_all(
        *(df.toDF("day", "hour", "hash") for df in hash_dfs)
    ).groupBy("day", "hour")
    checksums = Counter()
    for day, hour, checksum in grouped_hashes.agg(bit_xor("hash")).collect():
        for affected_hour in range(24) if hour is None else [hour]:
            checksums[day, affected_hour] ^= checksum
    return checksums


class _LiveFactsUpdater(ExitStack):
    """Updates the stream's tables and caches the last processed dates' context until closed.

    Batches containing only feed entries for those dates reuse the cached registry and stations
    without reading any other source.
    """

    def __init__(self, data_dir: str, store: Store, region: Region) -> None:
        super().__init__()
        self._data_dir = data_dir
        self._store = store
        self._region = region
        self.table = store.table(LIVE_FACTS_TABLE, *_HOUR_COLUMNS)
        self._log = BatchMergeLog(self.table)
        self._noted = store.table(f"{LIVE_FACTS_TABLE}.context", "local_date")
        self._positions = store.table(f"{LIVE_FACTS_TABLE}.positions", "local_date")
        self._context: tuple[Registry, Stations] | None = None
        self._covered: Dates | None = None

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        entries = batch_df.dropna(subset="local_hour").drop("addressed", "catalogued")
        updated_hours = self._log.record(entries, batch_id)
        affected_days = {day for day, _ in updated_hours}
        context_updates = batch_df.where("local_hour IS NULL")
        if not context_updates.isEmpty():
            self._covered = None
            affected_days |= self._dates_concerned(context_updates)
        for dates in Dates.runs_of(affected_days.intersection(self._log.dates())):
            hours = {hour for hour in updated_hours if hour[0] in dates}
            if (
                self._covered
                and dates.first in self._covered
                and dates.last in self._covered
            ):
                self._fuse(dates, hours, entries.schema)
            else:
                self._fuse_in_new_context(dates, hours, entries.schema)

    def _dates_concerned(self, context_updates: DataFrame) -> set[date]:
        """Return the dates whose context may have been changed by non-feed updates.

        An address affects the dates when a sensor was at its position. A catalog line affects all
        dates.
        """
        if not context_updates.where("catalogued").isEmpty():
            return set(self._log.dates())
        dates_df, addresses_df = (
            context_updates.select("local_date"),
            context_updates.select("addressed.*").dropna(),
        )
        if not addresses_df.isEmpty():
            matched_df = self._positions.read(_POSITION_SCHEMA).join(
                addresses_df, list(POSITION), "left_semi"
            )
            dates_df = dates_df.union(matched_df.select("local_date"))
        return {day for (day,) in dates_df.dropna().distinct().collect()}

    def _fuse_in_new_context(
        self, dates: Dates, updated_hours: set[HourKey], schema: StructType
    ) -> None:
        """Reload the context and rebuild the hours with new entries or a changed context checksum."""
        spark, region = self._store.spark, self._region
        self.close()
        with scratch_scope() as scratch_stack:
            registry, stations = read_context(
                spark, self._data_dir, region, dates, self._store
            )
            self._context = (
                Registry(registry.sensors, materialize(registry.flags)),
                stations,
            )
            self._covered = dates
            self.enter_context(scratch_stack.pop_all())
        checksum_rows = self._noted.read_dates(_CHECKSUM_SCHEMA, dates).collect()
        previous = {(day, hour): checksum for day, hour, checksum in checksum_rows}
        current = _compute_context_checksums(*self._context, region.zone)
        self._fuse(
            dates,
            updated_hours
            | {hour for hour in current if current[hour] != previous.get(hour)},
            schema,
        )
        sensors = registry.sensors.rows
        self._positions.overwrite(sensors.select("local_date", *POSITION).distinct())
        # Write checksums last so that a batch replayed after a restart rebuilds the same hours.
        self._noted.overwrite(
            create_local_df(
                spark, ((*hour, current[hour]) for hour in current), _CHECKSUM_SCHEMA
            )
        )

    def _fuse(self, dates: Dates, hours: set[HourKey], schema: StructType) -> None:
        registry, stations = self._context
        readings = materialize(merge_channels(self._log.read(schema, hours)))
        facts = fuse(readings, registry, stations)
        hour = local_hour("ts", self._region.zone)
        self.table.overwrite(facts.withColumn("local_hour", hour), hours)
        unmatched_df = registry.sensors.attach(
            readings, ["sensor_id", "local_date"], "left_anti"
        )
        log_metrics(
            "live facts",
            first=dates.first,
            last=dates.last,
            awaiting_polls=unmatched_df.count(),
        )


def stream_fused_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_bytes: int = MAX_BATCH_BYTES,
    every: str | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Update a fact table partitioned by date and hour as feed, poll, wind and monitor data arrive.

    Entries from both channels are logged, so an unmatched entry can be paired in a later batch.
    Readings whose sensor is not yet in any poll for that day are counted in the metrics and
    deferred until such a poll arrives. Each batch reads about `batch_bytes` of feed data.
    """
    with _LiveFactsUpdater(data_dir, Store(spark, out_dir), region) as updater:
        source_updates = _read_source_updates(spark, data_dir, region, batch_bytes)
        for_each_batch(source_updates, updater.update, updater.table, every)
    return updater.table.read(FACT_SCHEMA).select(
        *(*FACT_KEY, "local_date", "um2_5", "temperature", "humidity", "city"),
        *("wban_number", "wind_speed", "site", "monitor_pm25"),
    )
