"""Model input for scoring: 32 features per land cell and hour."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, timestamp_seconds, unix_seconds

from sensorgrid.functions.clock import HOUR_S
from sensorgrid.functions.wind import wind_vector
from sensorgrid.operators.grid import cross_join_hours
from sensorgrid.operators.imputation import fill_with_timestamp_mean
from sensorgrid.operators.keyed import (
    Dimension,
    join_first_match,
    last_per_key,
    join_lookup,
)
from sensorgrid.operators.neighborhood import (
    CELL_KEY,
    CELL_TIME_KEY,
    NEIGHBOR_COLUMNS,
    aggregate_by_cell,
    compute_neighbor_means,
)
from sensorgrid.operators.temporal import get_date_range
from sensorgrid.plans.facts.archive import (
    LABEL,
    get_archive_file_spans,
    deduplicate_valid_readings,
)
from sensorgrid.plans.facts.stations import Stations
from sensorgrid.plans.features.space_time import filter_scoring_readings
from sensorgrid.plans.features.training import (
    BASE_FEATURES,
    CONDITION_FEATURES,
    FEATURES,
)
from sensorgrid.plans.geography.proximity import (
    N_NEAREST_SENSORS,
    build_static_features,
    build_cells_with_nearest_sensors,
)
from sensorgrid.plans.geography.terrain import CENTRE_COLUMNS, land_cells
from sensorgrid.runtime import run_in_parallel, materialize
from sensorgrid.scope import ALL_DATES, STUDY_REGION, Dates, Region
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_table

CLIMATE_COLUMNS = ("humidity", "temperature")
WIND_VECTOR = ("wind_x", "wind_y")

_MAX_HOURS_PER_DAY = 25


@dataclass(frozen=True)
class ScoringHours:
    """Hourly timestamps, in epoch seconds, for which a source has scoring readings.

    `source` loads the readings for a date range without scanning other dates. The list of hours
    is bounded at 24 per day, regardless of the number of readings.
    """

    source: Callable[[Dates], DataFrame]
    zone: str
    seconds: Sequence[int] = ()

    @classmethod
    def of_archive(cls, archive: DataFrame, region: Region) -> "ScoringHours":
        """Create an instance backed by the archive, with no hours selected."""

        def load_readings(dates: Dates) -> DataFrame:
            filtered = archive.where(dates.hold_instant("created_at", region.zone))
            return filter_scoring_readings(deduplicate_valid_readings(filtered, region))

        return cls(load_readings, region.zone)

    def on(self, dates: Dates) -> "ScoringHours":
        """Select all hours with readings on the given local dates."""
        hours = self.source(dates).select(unix_seconds("ts")).distinct()
        return replace(self, seconds=sorted(epoch_s for (epoch_s,) in hours.collect()))

    def latest(self, n_hours: int, date_range: Dates | None) -> "ScoringHours":
        """Select hours less than `n_hours` before the latest, scanning `date_range` backwards."""
        hours, n_days = replace(self, seconds=()), n_hours // 24 + 2
        for dates in date_range.reaching_back(n_days + 1) if date_range else ():
            hours = self.on(dates)
            if hours.seconds and (hours.dates.last - dates.first).days >= n_days - 1:
                break
        return hours.where(
            lambda epoch_s: epoch_s > hours.seconds[-1] - n_hours * HOUR_S
        )

    def where(self, predicate: Callable[[int], bool]) -> "ScoringHours":
        """Select the hours that satisfy `predicate`."""
        return replace(self, seconds=list(filter(predicate, self.seconds)))

    def day_of(self, epoch_s: int) -> date:
        """Convert epoch seconds to a local date."""
        return datetime.fromtimestamp(epoch_s, ZoneInfo(self.zone)).date()

    @property
    def dates(self) -> Dates:
        """The local date range of the selected hours, or the epoch's date if there are none."""
        return Dates(*(self.day_of(agg(self.seconds, default=0)) for agg in (min, max)))

    def span(self, ts: str) -> Column:
        """Return a predicate for `ts` in [start of the first hour, end of the last hour)."""
        if not self.seconds:
            return lit(False)
        start = lit(self.seconds[0])
        end = lit(self.seconds[-1] + HOUR_S)
        return (col(ts) >= timestamp_seconds(start)) & (
            col(ts) < timestamp_seconds(end)
        )

    def readings(self) -> DataFrame:
        """Return the readings for the selected hours, scanning only their dates."""
        readings = self.source(self.dates).where(
            unix_seconds("ts").isin(list(self.seconds))
        )
        return readings.select(
            "entry_id", "sensor_id", *CELL_TIME_KEY, LABEL, *CLIMATE_COLUMNS
        )


def get_latest_archive_hours(
    spark: SparkSession,
    data_dir: str,
    region: Region,
    n_hours: int,
    dates: Dates = ALL_DATES,
    store: Store | None = None,
) -> ScoringHours:
    """Return the archive's scoring hours in `dates` that are less than `n_hours` before the latest.

    A persistent store tracks each file's date range, so older files are skipped.
    """
    if store and store.lasting:
        file_spans = get_archive_file_spans(data_dir, store, region.zone)

        def load_readings(scan_dates: Dates) -> DataFrame:
            return ScoringHours.of_archive(file_spans.read(scan_dates), region).source(
                scan_dates
            )

        return ScoringHours(load_readings, region.zone).latest(
            n_hours, file_spans.dates(dates)
        )
    archive = read_raw_table(spark, data_dir, "sensor_readings")
    filtered = archive.where(dates.hold_instant("created_at", region.zone))
    date_range = get_date_range(filtered, col("created_at"), region.zone)
    return ScoringHours.of_archive(archive, region).latest(n_hours, date_range)


def _get_run_scoring_hours(
    spark: SparkSession, data_dir: str, region: Region, dates: Dates | None
) -> ScoringHours:
    if dates:
        archive = read_raw_table(spark, data_dir, "sensor_readings")
        return ScoringHours.of_archive(archive, region).on(dates)
    hours = get_latest_archive_hours(spark, data_dir, region, _MAX_HOURS_PER_DAY)
    return hours.where(lambda epoch_s: hours.day_of(epoch_s) == hours.dates.last)


def with_station_values(
    df: DataFrame, stations: Stations, hours: ScoringHours
) -> DataFrame:
    """Add PM2.5 from each row's `closest_site` and wind from its `closest_station` at `ts`."""
    station = col("wban_number").alias("closest_station")
    site = col("site").alias("closest_site")
    wind_cols = [expr.alias(name) for name, expr in wind_vector().items()]
    wind = stations.wind.reports.narrowed(
        lambda reports: reports.where(hours.span("ts")).select(
            station, "ts", *wind_cols
        )
    )
    monitors = stations.monitors.reports.narrowed(
        lambda reports: reports.where(hours.span("ts")).select(
            site, "ts", "monitor_pm25"
        )
    )
    return wind.attach(
        monitors.attach(df, ["closest_site", "ts"]), ["closest_station", "ts"]
    )


def with_climate(df: DataFrame, cells: DataFrame, readings: DataFrame) -> DataFrame:
    """Add humidity and temperature from the first of a cell's `nearest_sensors` with a reading.

    Only sensors referenced by a cell are kept, so the grid size bounds the lookup table.
    """
    sensor_ids = cells.select(explode("nearest_sensors").alias("sensor_id")).distinct()
    candidate_readings = join_lookup(readings, sensor_ids, ["sensor_id"], "left_semi")
    latest = last_per_key(candidate_readings, ["sensor_id", "ts"], "entry_id")
    reports = latest.select("sensor_id", "ts", *CLIMATE_COLUMNS)
    return join_first_match(
        df,
        "nearest_sensors",
        N_NEAREST_SENSORS,
        reports,
        "sensor_id",
        ["ts"],
        rank="nn_rank",
    )


def build_scoring_features(
    static: DataFrame, stations: Stations, hours: ScoringHours
) -> DataFrame:
    """Build the features for every cell in `static` at every scoring hour.

    Nulls are imputed with the hourly mean across all cells, which counts missing wind as zero.
    An hour in which a feature is null for every cell cannot be scored and is dropped.
    """
    cells, readings = run_in_parallel(
        static.sparkSession,
        lambda: Dimension.of(static),
        lambda: materialize(hours.readings()),
    )
    df = with_station_values(
        cross_join_hours(cells.rows, hours.seconds), stations, hours
    )
    df = with_climate(df, cells.rows, readings)
    cube = Dimension.of(df.select(*CELL_TIME_KEY, *BASE_FEATURES))
    if cube.n_rows != cells.n_rows * len(hours.seconds):
        raise ValueError(
            f"{cube.n_rows} rows for {cells.n_rows} cells at {len(hours.seconds)} hours"
        )

    non_wind_cols = [name for name in CONDITION_FEATURES if name not in WIND_VECTOR]
    imputed = fill_with_timestamp_mean(
        cube.rows, non_wind_cols, cube.rows, nulls_as_zero=WIND_VECTOR
    ).dropna()
    neighbor_means = compute_neighbor_means(aggregate_by_cell(readings, LABEL))
    # Both sides have one row per cell and hour: too large to broadcast, and not skewed. A
    # sort-merge join also keeps similar rows adjacent, which speeds up tree model scoring.
    joined = imputed.join(neighbor_means.hint("merge"), list(CELL_TIME_KEY), "left")
    return joined.fillna(0.0, NEIGHBOR_COLUMNS).select(*CELL_TIME_KEY, *FEATURES)


def cell_hour_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: Dates | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Return hourly nearest-station PM2.5 and wind per land cell (default: the latest day)."""
    hours = _get_run_scoring_hours(spark, data_dir, region, dates)
    cells, stations = run_in_parallel(
        spark,
        lambda: land_cells(spark, data_dir, region),
        lambda: Stations.read(
            spark, data_dir, region, per_day=False, reports_on=hours.dates
        ),
    )
    renames = {"site": "closest_site", "wban_number": "closest_station"}
    df = cross_join_hours(
        stations.assign(cells, CENTRE_COLUMNS).withColumnsRenamed(renames),
        hours.seconds,
    )
    enriched = with_station_values(df, stations, hours)
    return enriched.select(*CELL_TIME_KEY, "monitor_pm25", *WIND_VECTOR)


def cell_hour_climate(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: Dates | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Return hourly nearest-sensor climate values per land cell (default: the latest day)."""

    def build_cells() -> DataFrame:
        ids = col("sensors.sensor_id").alias("nearest_sensors")
        return materialize(
            build_cells_with_nearest_sensors(spark, data_dir, region).select(
                *CELL_KEY, ids
            )
        )

    cells, hours = run_in_parallel(
        spark,
        build_cells,
        lambda: _get_run_scoring_hours(spark, data_dir, region, dates),
    )
    climate = with_climate(
        cross_join_hours(cells, hours.seconds), cells, hours.readings()
    )
    return climate.select(*CELL_TIME_KEY, "sensor_id", "nn_rank", *CLIMATE_COLUMNS)


def scoring_features(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: Dates | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Return the 32 features per land cell and hour in `dates` (default: the latest day)."""
    hours = _get_run_scoring_hours(spark, data_dir, region, dates)
    return build_scoring_features(
        *build_static_features(spark, data_dir, region, hours.dates), hours
    )
