"""The live fact table: feed readings enriched with sensor, address, wind and PM2.5 data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sensorgrid.functions.clock import (
    day_type,
    local_hour,
    year_month,
    time_of_day,
    weekday,
)
from sensorgrid.functions.wind import wind_compass
from sensorgrid.operators.keyed import Dimension, join_lookup
from sensorgrid.operators.nearest import DEGREES
from sensorgrid.plans.facts.freshness import newer_deliveries
from sensorgrid.plans.facts.stations import Stations
from sensorgrid.plans.ingest.addresses import (
    ADDRESS_COLUMNS,
    with_address,
    with_stored_address,
)
from sensorgrid.plans.ingest.feeds import landed_entries, read_readings
from sensorgrid.plans.ingest.monitors import INTERPOLATED_MEASURES, SITE_DETAILS
from sensorgrid.plans.ingest.registry import (
    CHANNELS,
    FLAGS,
    first_record_per_sensor_day,
    build_registry_records,
    aggregate_slot_flags,
)
from sensorgrid.plans.ingest.weather import REPORT_DETAILS, WIND_COLUMNS
from sensorgrid.runtime import run_in_parallel, log_metrics
from sensorgrid.scope import ALL_DATES, STUDY_REGION, Dates, Region
from sensorgrid.sources.feeds import MEASURES
from sensorgrid.sources.schemas import FACT_SCHEMA, MONTHLY_FACT_SCHEMA
from sensorgrid.sources.store import PartitionedTable, Store
from sensorgrid.sources.tables import read_raw_table

OUTDOORS = "outside"

FACT_KEY = ("sensor_id", "ts")
SENSOR_FIELDS = (
    "sensor_name",
    "parent_id",
    "device_loc_typ",
    "lat",
    "lon",
    "is_owner",
    *CHANNELS,
)
WIND_FIELDS = ("call_sign", *WIND_COLUMNS, *REPORT_DETAILS)
MONITOR_FIELDS = (*INTERPOLATED_MEASURES, "category", *SITE_DETAILS)
FACT_COLUMNS = (
    *(*FACT_KEY, "local_date", *MEASURES),
    *(*SENSOR_FIELDS, *FLAGS, *ADDRESS_COLUMNS),
    *("wban_number", *WIND_FIELDS, "site", *MONITOR_FIELDS),
)
# The fact columns that most consumers need.
FACT_OVERVIEW = (
    *(*FACT_KEY, "local_date", "lat", "lon", "um2_5", "temperature", "humidity"),
    *(
        "high_reading_flag",
        "city",
        "wban_number",
        "call_sign",
        "wind_data",
        "wind_direction",
    ),
    *(
        "wind_speed",
        "gusts",
        "gust_speed",
        "sys_maint_reqd",
        "site",
        "monitor_pm25",
        "aqi",
    ),
)
CATEGORIES = ("wkday", "daytype", "timeofday", "wind_compass")

_WIND_FLAGS = ("wind_data", "gusts", "variable_winds", "sys_maint_reqd")

_read_fact_stations = partial(
    Stations.read, wind_values=WIND_FIELDS, monitor_values=MONITOR_FIELDS
)


def daily_table(store: Store) -> PartitionedTable:
    """Return the daily fact table, written by the daily job and the backfill."""
    return store.table("facts", "local_date", by_place=True)


def get_monthly_table(store: Store) -> PartitionedTable:
    """Return the curated monthly table, subpartitioned by date so one date can be overwritten."""
    return store.table("monthly_facts", "local_month", "local_date", by_place=True)


def _daily_sensor_attributes(records: DataFrame) -> DataFrame:
    return first_record_per_sensor_day(records).select(
        "sensor_id", "local_date", *SENSOR_FIELDS
    )


@dataclass(frozen=True)
class Registry:
    """Sensor metadata from registry polls: attributes and address per day, flags per time slot."""

    sensors: Dimension
    flags: DataFrame

    @classmethod
    def of(
        cls, records: DataFrame, add_address: Callable[[DataFrame], DataFrame]
    ) -> "Registry":
        """Build both lookup tables. Each has one row per join key, so joins do not fan out."""
        return cls(
            Dimension.of(add_address(_daily_sensor_attributes(records))),
            aggregate_slot_flags(records),
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        region: Region,
        dates: Dates = ALL_DATES,
        book: Store | None = None,
    ) -> "Registry":
        """Build the registry from the raw polls.

        Addresses come from the lookup table in the `book` store if given, or from the raw table.
        """
        records = build_registry_records(
            read_raw_table(spark, data_dir, "sensor_snapshots"), region, dates
        )
        if book:
            return cls.of(records, partial(with_stored_address, store=book))
        addresses_df = read_raw_table(spark, data_dir, "addresses")
        return cls.of(records, partial(with_address, addresses=addresses_df))

    def describe(self, readings: DataFrame) -> DataFrame:
        """Left join sensor attributes, address and flags to readings; unknown sensors get nulls."""
        # Both sides are already aggregated by this key, so joining them first avoids a shuffle.
        with_flags_df = readings.join(self.flags, [*FACT_KEY, "local_date"], "left")
        return self.sensors.attach(with_flags_df, ["sensor_id", "local_date"])


def read_context(
    spark: SparkSession,
    data_dir: str,
    region: Region,
    dates: Dates = ALL_DATES,
    store: Store | None = None,
    book: Store | None = None,
) -> tuple[Registry, Stations]:
    """Read the registry and station data that `fuse` joins to the readings."""
    registry, stations = run_in_parallel(
        spark,
        lambda: Registry.read(spark, data_dir, region, dates, book),
        lambda: _read_fact_stations(spark, data_dir, region, dates, store),
    )
    return registry, stations


def _to_fact_schema(matched_df: DataFrame) -> DataFrame:
    # Flags are false if no station matched, and stay null if the matched station has no report.
    flags = {flag: col("wban_number").isNotNull() & col(flag) for flag in _WIND_FLAGS}
    return matched_df.withColumns(flags).select(*FACT_COLUMNS)


def fuse(readings: DataFrame, registry: Registry, stations: Stations) -> DataFrame:
    """Build fact rows by joining outdoor readings with registry and station data.

    A sensor has one position per day, so the nearest-station search runs once per sensor and day
    rather than once per reading.
    """
    is_outdoors = col("device_loc_typ") == OUTDOORS
    sensor_dim = Dimension.of(stations.assign(registry.sensors.rows.where(is_outdoors)))
    outdoor_df = (
        Registry(sensor_dim, registry.flags).describe(readings).where(is_outdoors)
    )
    return _to_fact_schema(stations.with_values(outdoor_df))


def read_facts(
    data_dir: str, store: Store, region: Region, dates: Dates, book: Store | None = None
) -> DataFrame:
    """Build fact rows from the raw tables in `data_dir`."""
    readings, context = run_in_parallel(
        store.spark,
        lambda: read_readings(data_dir, store, region.zone, dates),
        lambda: read_context(store.spark, data_dir, region, dates, store, book),
    )
    return fuse(readings, *context)


def _has_polls(
    spark: SparkSession, data_dir: str, region: Region, dates: Dates
) -> bool:
    polls_df = read_raw_table(spark, data_dir, "sensor_snapshots")
    return not build_registry_records(polls_df, region, dates).isEmpty()


def fuse_absent_dates(
    data_dir: str, store: Store, region: Region, dates: Dates
) -> None:
    """Build and write facts for the dates in `dates` that have feed data but no stored facts.

    Dates on which no poll lists a sensor produce no facts, so later runs skip them.
    """
    table, missing_ranges = daily_table(store), [dates]
    if stored_dates := set(table.dates()):
        feed_dates = landed_entries(data_dir, store, region.zone).dates()
        missing_ranges = Dates.runs_of(
            day for day in feed_dates if day in dates and day not in stored_dates
        )
        missing_ranges = [
            date_range
            for date_range in missing_ranges
            if _has_polls(store.spark, data_dir, region, date_range)
        ]
    for date_range in missing_ranges:
        table.overwrite(read_facts(data_dir, store, region, date_range))


def read_outdoor_facts(store: Store, dates: Dates) -> DataFrame:
    """Read the stored facts for `dates`, excluding the indoor rows that a backfill keeps."""
    facts = daily_table(store).read_dates(FACT_SCHEMA, dates)
    return facts.where(col("device_loc_typ") == OUTDOORS)


def get_or_build_daily_facts(
    data_dir: str, store: Store, region: Region, dates: Dates
) -> DataFrame:
    """Return the outdoor daily facts for `dates`, building any missing dates first."""
    fuse_absent_dates(data_dir, store, region, dates)
    return read_outdoor_facts(store, dates)


def get_or_build_monthly_facts(
    data_dir: str, store: Store, region: Region, dates: Dates
) -> DataFrame:
    """Return the curated monthly facts for `dates`, building any missing dates first."""
    table = get_monthly_table(store)

    def read_monthly_facts() -> DataFrame:
        return table.read_dates(MONTHLY_FACT_SCHEMA, dates).where(dates.hold())

    curated_dates = {
        day for (day,) in read_monthly_facts().select("local_date").distinct().collect()
    }
    daily_df = get_or_build_daily_facts(data_dir, store, region, dates)
    if missing_dates := [
        day
        for day in daily_table(store).dates()
        if day in dates and day not in curated_dates
    ]:
        table.append_new(
            curate_facts(
                daily_df.where(daily_df.local_date.isin(missing_dates)), region.zone
            ),
            FACT_KEY,
        )
    return read_monthly_facts()


def curate_facts(
    facts: DataFrame, zone: str, *, keep_high_readings: bool = False
) -> DataFrame:
    """Drop flagged facts and those with a null `um2_5`, then add calendar and compass categories.

    A null flag is treated as not set.
    """
    flags = (
        ["sys_maint_reqd"]
        if keep_high_readings
        else ["sys_maint_reqd", "high_reading_flag"]
    )
    valid_df = facts.where(col("um2_5").isNotNull())
    for flag in flags:
        valid_df = valid_df.where(~col(flag).eqNullSafe(True))
    return valid_df.withColumns(
        {
            "local_month": year_month("local_date"),
            "wkday": weekday("local_date"),
            "daytype": day_type("local_date"),
            "timeofday": time_of_day(local_hour("ts", zone)),
            "wind_compass": wind_compass(),
        }
    )


def overwrite_facts(
    store: Store, facts: DataFrame, days: Sequence[date], zone: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the daily and monthly partitions for `days` from `facts`, and return both."""
    daily_df = daily_table(store).replace_days(facts, days)
    return daily_df, get_monthly_table(store).replace_days(
        curate_facts(daily_df, zone), days
    )


def enrich_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Enrich each live reading with its sensor's attributes, point-in-time flags and address."""
    readings = read_readings(data_dir, Store(spark), region.zone, dates)
    enriched_df = Registry.read(spark, data_dir, region, dates).describe(readings)
    return enriched_df.select(
        *(*FACT_KEY, "local_date", "um2_5", "temperature", "humidity"),
        *("sensor_name", "parent_id", "device_loc_typ", "lat", "lon"),
        *(*FLAGS, "city", "county", "zipcode"),
    )


def fuse_daily_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    stored_addresses: bool = False,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Run the daily job: join feeds, polls, wind reports and monitors, and write the fact table.

    With `stored_addresses`, addresses come from the lookup table that `refresh_addresses`
    maintains in `out_dir`.
    """
    store = Store(spark, out_dir)
    facts = read_facts(
        data_dir, store, region, dates, store if stored_addresses else None
    )
    return daily_table(store).replace(facts).select(*FACT_OVERVIEW)


def curate_monthly_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Append the cleaned facts, with calendar and compass categories, to the monthly table.

    Reads the daily facts in `out_dir`, building any missing dates first. Stored dates are not
    rebuilt; those returned by `newer_deliveries` are logged as outdated.
    """
    store = Store(spark, out_dir)
    late_df = newer_deliveries(data_dir, daily_table(store), region, dates)
    late_counts = sorted(late_df.groupBy("local_date").sum("n_deliveries").collect())
    log_metrics(
        "outdated facts", newer_deliveries={str(day): n for day, n in late_counts}
    )
    table = get_monthly_table(store)
    daily_df = get_or_build_daily_facts(data_dir, store, region, dates)
    table.append_new(curate_facts(daily_df, region.zone), FACT_KEY)
    monthly_df = table.read_dates(MONTHLY_FACT_SCHEMA, dates).where(dates.hold())
    measures = ("um2_5", "wind_direction", "wind_speed", "monitor_pm25")
    return monthly_df.select(*FACT_KEY, "local_month", *measures, *CATEGORIES)


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    frozen_day: date | None = None,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Backfill facts for the dates before polling began, using a one-day registry snapshot.

    The snapshot date `frozen_day` defaults to the registry's first date. Historical sensor flags
    are null, indoor and unregistered sensors are kept, and station distance is measured in degrees.
    """
    store = Store(spark, out_dir)
    snapshots_df = read_raw_table(spark, data_dir, "sensor_snapshots")
    if frozen_day is None:
        (frozen_day,) = (
            build_registry_records(snapshots_df, region)
            .agg(F.min("local_date"))
            .first()
        )
    is_backfill_date = dates.hold() & (col("local_date") < lit(frozen_day).cast("date"))

    def read_enriched_readings() -> DataFrame:
        registry_df = build_registry_records(
            snapshots_df, region, Dates(frozen_day, frozen_day)
        )
        sensors_df = with_address(
            _daily_sensor_attributes(registry_df),
            read_raw_table(spark, data_dir, "addresses"),
        )
        readings = read_readings(data_dir, store, region.zone, dates)
        enriched_df = join_lookup(
            readings.where(is_backfill_date),
            sensors_df.drop("local_date"),
            ["sensor_id"],
        )
        return enriched_df.withColumns(dict.fromkeys(FLAGS, lit(None).cast("boolean")))

    enriched_df, stations = run_in_parallel(
        spark,
        read_enriched_readings,
        lambda: _read_fact_stations(
            spark, data_dir, region, dates, store, metric=DEGREES
        ),
    )
    return (
        daily_table(store)
        .replace(_to_fact_schema(stations.match(enriched_df)))
        .select(
            *(
                *FACT_KEY,
                "local_date",
                "um2_5",
                "device_loc_typ",
                "lat",
                "lon",
                "high_reading_flag",
            ),
            *(
                "city",
                "wban_number",
                "wind_direction",
                "wind_speed",
                "site",
                "monitor_pm25",
            ),
        )
    )
