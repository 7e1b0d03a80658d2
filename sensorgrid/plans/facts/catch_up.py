"""Incremental nightly load that detects and rebuilds the dates affected by new deliveries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit, struct, when

from sensorgrid.functions.clock import local_date
from sensorgrid.operators.nearest import KILOMETRES
from sensorgrid.operators.shaping import union_all
from sensorgrid.plans.facts.deliveries import (
    MONITOR_RECORDS,
    PAYLOADS,
    POLLS,
    WIND_LINES,
    DeliveryLog,
    receipt_aggregates,
)
from sensorgrid.plans.facts.live import (
    FACT_KEY,
    MONITOR_FIELDS,
    WIND_FIELDS,
    Registry,
    daily_table,
    fuse,
    overwrite_facts,
)
from sensorgrid.plans.facts.stations import Network, Stations
from sensorgrid.plans.geography.terrain import read_terrain
from sensorgrid.plans.ingest.addresses import update_address_lookup, with_stored_address
from sensorgrid.plans.ingest.feeds import LIVE_READINGS_TABLE
from sensorgrid.plans.ingest.monitors import MONITOR_STEPS_TABLE, interpolate_deliveries
from sensorgrid.plans.ingest.registry import REGISTRY_TABLE, deduplicate_registry_states
from sensorgrid.plans.ingest.weather import DAILY_WIND_TABLE, build_wind_table
from sensorgrid.plans.modelling.renewal import overwrite_extract, replace_training_rows
from sensorgrid.runtime import (
    run_in_parallel,
    materialize,
    create_empty_df,
    log_metrics,
    scratch_scope,
    create_local_df,
)
from sensorgrid.scope import STUDY_REGION, Region
from sensorgrid.sources.feeds import merge_channels
from sensorgrid.sources.schemas import FACT_SCHEMA
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_table

# A fact counts as revised if any of these columns changes.
_MONITORED_MEASURES = ("um2_5", "temperature", "humidity")
_STATS_TABLE = "fact_figures"
_STATS_SCHEMA = """
    local_date date, n_facts bigint, n_monthly bigint, n_training bigint, n_added bigint,
    n_revised bigint, mean_um2_5 double, mean_temperature double"""
_RUN_STATS_SCHEMA = f"run_date date, {_STATS_SCHEMA}"


@dataclass(frozen=True)
class _NightlyRun:
    """A single incremental run.

    `touched` maps each source to its affected dates, and `days` is the subset that has registry
    polls. Only those days can have facts. Earlier ones belong to the backfill and are not modified.
    """

    data_dir: str
    store: Store
    region: Region
    deliveries: DeliveryLog
    touched: Mapping[str, Sequence[date]]
    days: Sequence[date]

    def rebuild(self) -> None:
        """Refresh the source tables, the daily, monthly and training tables, and their stats."""
        store = self.store
        tasks = (self._readings, self._registry, self._wind, self._monitors)
        terrain = partial(read_terrain, store.spark, self.data_dir)
        previous_df, terrain, readings_df, registry, *networks = run_in_parallel(
            store.spark, self._facts_before, terrain, *tasks
        )
        facts_df = fuse(readings_df, registry, Stations(*networks))
        daily_df, monthly_df = overwrite_facts(
            store, facts_df, self.days, self.region.zone
        )
        extract_df = overwrite_extract(store, monthly_df, self.days, self.region)
        training_df = replace_training_rows(store, extract_df, self.days, terrain)
        stats_df = _compute_daily_stats(
            daily_df.join(previous_df, list(FACT_KEY), "left"), monthly_df, training_df
        )
        store.table(_STATS_TABLE, "local_date").replace_days(stats_df, self.days)

    def _current(
        self, source: str, name: str, build_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        """Overwrite the affected partitions of a source's table and return its rows for `days`."""
        table = self.store.table(name, "local_date")
        affected_dates = self.touched[source]
        df = build_fn(self.deliveries.of(source, affected_dates))
        if affected_dates:
            table.replace_days(df, affected_dates)
        return table.read_days(df.schema, self.days)

    def _facts_before(self) -> DataFrame:
        facts_df = daily_table(self.store).read_days(FACT_SCHEMA, self.days)
        return materialize(
            facts_df.select(*FACT_KEY, struct(*_MONITORED_MEASURES).alias("before"))
        )

    def _readings(self) -> DataFrame:
        return self._current(PAYLOADS, LIVE_READINGS_TABLE, merge_channels)

    def _registry(self) -> Registry:
        states_df = self._current(POLLS, REGISTRY_TABLE, deduplicate_registry_states)
        if self.touched[POLLS]:
            update_address_lookup(self.data_dir, self.store, states_df)
        return Registry.of(states_df, partial(with_stored_address, store=self.store))

    def _wind(self) -> Network:
        station_lines_df = read_raw_table(
            self.store.spark, self.data_dir, "station_lines"
        )
        build_fn = partial(
            build_wind_table, station_lines=station_lines_df, region=self.region
        )
        wind_df = self._current(WIND_LINES, DAILY_WIND_TABLE, build_fn)
        return Network.of(wind_df, "wban_number", WIND_FIELDS, KILOMETRES, per_day=True)

    def _monitors(self) -> Network:
        build_fn = partial(
            interpolate_deliveries, sites=self.deliveries.sites, zone=self.region.zone
        )
        steps_df = self._current(MONITOR_RECORDS, MONITOR_STEPS_TABLE, build_fn)
        return Network.of(steps_df, "site", MONITOR_FIELDS, KILOMETRES, per_day=True)


def _compute_daily_stats(
    daily: DataFrame, monthly: DataFrame, training: DataFrame
) -> DataFrame:
    """Compute per-date row counts, means, and counts of facts added or revised since `before`."""
    is_new = col("before").isNull()
    is_unchanged = col("before").eqNullSafe(struct(*_MONITORED_MEASURES))
    metrics_per_table = (
        {"n_facts": lit(True), "n_added": is_new, "n_revised": ~is_new & ~is_unchanged},
        {
            "n_monthly": lit(True),
            "mean_um2_5": "um2_5",
            "mean_temperature": "temperature",
        },
        {"n_training": lit(True)},
    )
    metric_dfs = [
        df.select("local_date", *metrics.values()).toDF("local_date", *metrics)
        for df, metrics in zip(
            (daily, monthly, training), metrics_per_table, strict=True
        )
    ]
    agg_exprs = [
        (avg if name.startswith("mean_") else count_if)(name).alias(name)
        for name in chain(*metrics_per_table)
    ]
    return union_all(*metric_dfs).groupBy("local_date").agg(*agg_exprs)


def load_night(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Incrementally update the daily facts, monthly facts and training table from landed data.

    Payloads fetched after `run_date` are deferred to a later run. Only dates with deliveries
    missing from the ledger are written. Their partitions are fully overwritten, which applies
    revisions and removes rows that no longer qualify. The ledger is written last, so the dates of
    an interrupted run are reprocessed on retry.

    Returns one row per date that has facts, with its row counts in the three tables, the number of
    facts added and revised by this run, and the means of its monthly facts.
    """
    store = Store(spark, out_dir)
    with scratch_scope():
        delivery_log = DeliveryLog(data_dir, store, region, run_date)
        dates_by_source = delivery_log.touched_dates()
        affected_dates = set(chain(*dates_by_source.values()))
        rebuild_dates = sorted(
            affected_dates.intersection(delivery_log.logs[POLLS].dates())
        )
        if affected_dates:
            _NightlyRun(
                data_dir, store, region, delivery_log, dates_by_source, rebuild_dates
            ).rebuild()
            delivery_log.record_built(affected_dates)
    log_metrics("night", run_date=run_date, rebuilt=[str(day) for day in rebuild_dates])

    is_rebuilt = col("local_date").isin(rebuild_dates)
    change_counts = {
        name: when(is_rebuilt, col(name)).otherwise(0)
        for name in ("n_added", "n_revised")
    }
    stats_df = (
        store.table(_STATS_TABLE, "local_date")
        .read(_STATS_SCHEMA)
        .withColumns(change_counts)
    )
    # Collect eagerly (one row per date), because the next run overwrites the stored stats.
    return create_local_df(
        spark, [(run_date, *row) for row in stats_df.collect()], _RUN_STATS_SCHEMA
    )


def catch_up_late_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Replay `load_night` for each payload fetch date to show how the tables converge."""
    root = Store(spark, out_dir).root
    payloads_df = read_raw_table(spark, data_dir, "feed_payloads")
    fetch_dates_df = payloads_df.select(
        local_date("fetched_at", region.zone).alias("day")
    ).dropna()
    run_stats_dfs = [
        load_night(spark, data_dir, root, run_date=day, region=region)
        for (day,) in sorted(fetch_dates_df.distinct().collect())
    ]
    return union_all(create_empty_df(spark, _RUN_STATS_SCHEMA), *run_stats_dfs)


def pending_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Summarize the valid deliveries not yet processed by `load_night`, per date and source."""
    pending_df = DeliveryLog(data_dir, Store(spark, out_dir), region).pending()
    return pending_df.groupBy("local_date", "source").agg(*receipt_aggregates())
