"""The nightly load, in which each stage reads the tables written upstream, and fact queries."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sensorgrid.operators.nearest import KILOMETRES
from sensorgrid.operators.shaping import union_all
from sensorgrid.plans.facts.archive import filter_outdoor_rows
from sensorgrid.plans.facts.live import (
    CATEGORIES,
    FACT_KEY,
    FACT_OVERVIEW,
    MONITOR_FIELDS,
    WIND_FIELDS,
    Registry,
    fuse,
    overwrite_facts,
    get_or_build_daily_facts,
    get_or_build_monthly_facts,
)
from sensorgrid.plans.facts.stations import Network, Stations
from sensorgrid.plans.ingest.addresses import update_address_lookup, with_stored_address
from sensorgrid.plans.ingest.feeds import LIVE_READINGS_TABLE, read_readings
from sensorgrid.plans.ingest.monitors import MONITOR_STEPS_TABLE, read_monitor_steps
from sensorgrid.plans.ingest.registry import consolidate_registry
from sensorgrid.plans.ingest.weather import read_wind, upsert_wind
from sensorgrid.runtime import run_in_parallel, create_empty_df
from sensorgrid.scope import ALL_DATES, CORE_BOX, STUDY_REGION, Box, Dates, Region
from sensorgrid.sources.schemas import MONTHLY_FACT_SCHEMA
from sensorgrid.sources.store import Store

ALL_HOURS = (0, 23)
READERS_BY_GRAIN = {
    "daily": get_or_build_daily_facts,
    "monthly": get_or_build_monthly_facts,
}

# Default date range and local hours for each grain, used when no dates are given.
DEFAULT_READS: Mapping[str, tuple[Dates, tuple[int, int]]] = {
    "monthly": (Dates(date(2020, 10, 31), date(2020, 11, 1)), ALL_HOURS),
    "daily": (Dates(date(2020, 11, 1), date(2020, 11, 3)), (1, 12)),
}


def run_daily_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Run the full nightly load: registry, addresses, readings, stations, daily and monthly facts.

    Each stage is idempotent, overwriting only the run's dates or appending only new rows, so an
    interrupted run can be retried. `load_night` also detects which dates to process. Returns the
    daily facts with their `local_month` partition, which is null for rows dropped by curation.
    """
    store = Store(spark, out_dir)

    def load_registry() -> Registry:
        states_df = consolidate_registry(
            spark, data_dir, store.root, dates=dates, region=region
        )
        update_address_lookup(data_dir, store, states_df)
        return Registry.of(states_df, partial(with_stored_address, store=store))

    def load_readings() -> DataFrame:
        merged_df = read_readings(data_dir, store, region.zone, dates)
        return store.table(LIVE_READINGS_TABLE, "local_date").replace(merged_df)

    def load_wind() -> Network:
        stored_df = upsert_wind(store, read_wind(spark, data_dir, region, dates, store))
        return Network.of(
            stored_df, "wban_number", WIND_FIELDS, KILOMETRES, per_day=True
        )

    def load_monitors() -> Network:
        steps_df = read_monitor_steps(spark, data_dir, region.zone, dates, store)
        stored_df = store.table(MONITOR_STEPS_TABLE, "local_date").replace(steps_df)
        return Network.of(stored_df, "site", MONITOR_FIELDS, KILOMETRES, per_day=True)

    registry, readings_df, *networks = run_in_parallel(
        spark, load_registry, load_readings, load_wind, load_monitors
    )
    polled_dates = [
        day
        for (day,) in registry.sensors.rows.select("local_date").distinct().collect()
    ]
    facts_df = fuse(readings_df, registry, Stations(*networks))
    daily_df, monthly_df = overwrite_facts(store, facts_df, polled_dates, region.zone)
    return daily_df.join(
        monthly_df.select(*FACT_KEY, "local_month"), list(FACT_KEY), "left"
    ).select(
        *(*FACT_KEY, "local_date", "lat", "lon", "um2_5", "wind_speed", "monitor_pm25"),
        *("city", "county", "zipcode", "local_month"),
    )


def query_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grain: str | None = None,
    box: Box = CORE_BOX,
    dates: Dates | None = None,
    hours: tuple[int, int] | None = None,
    all_columns: bool = False,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Query the 'daily' or 'monthly' facts, or both, by bounding box, dates and local hours.

    Only the requested partitions are read. Missing dates are built first, and existing data is
    never rewritten. Falls back to `DEFAULT_READS` if `dates` is not given.
    """
    # Pin the root so the second grain reuses what the first wrote, even in a temporary directory.
    store = Store(spark, Store(spark, out_dir).root)
    result_dfs = []
    for grain_name in [grain] if grain else DEFAULT_READS:
        query_dates, default_hours = (
            (dates, ALL_HOURS) if dates else DEFAULT_READS[grain_name]
        )
        facts_df = READERS_BY_GRAIN[grain_name](data_dir, store, region, query_dates)
        filtered_df = filter_outdoor_rows(
            facts_df, "ts", box, query_dates, hours or default_hours, region.zone
        )
        result_dfs.append(filtered_df.withColumn("grain", lit(grain_name)))
    full_schema_df = create_empty_df(spark, MONTHLY_FACT_SCHEMA)
    output_cols = (
        full_schema_df.columns if all_columns else (*FACT_OVERVIEW, *CATEGORIES)
    )
    return union_all(full_schema_df, *result_dfs).select("grain", *output_cols)
