"""Wind stations and regulatory monitors, and lookups that join their values to readings."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from sensorgrid.operators.keyed import Dimension, join_lookup
from sensorgrid.operators.nearest import KILOMETRES, Metric, Neighbors
from sensorgrid.plans.ingest.monitors import read_monitor_steps
from sensorgrid.plans.ingest.weather import read_wind
from sensorgrid.runtime import run_in_parallel
from sensorgrid.scope import ALL_DATES, Dates, Region
from sensorgrid.sources.store import Store

# Columns the models require from each network.
MODEL_WIND_FIELDS = ("wind_direction", "wind_speed", "sys_maint_reqd")
MODEL_MONITOR_FIELDS = ("monitor_pm25",)

_LOCATION_KEY = ("local_date", "lat", "lon")


@dataclass(frozen=True)
class Network:
    """Reports for one station type, keyed by station and `ts`, with a nearest-neighbour index."""

    key: str
    reports: Dimension
    search: Neighbors
    located: DataFrame
    metric: Metric

    @classmethod
    def of(
        cls,
        reports: DataFrame,
        key: str,
        value_cols: Sequence[str],
        metric: Metric,
        per_day: bool,
        reports_on: Dates | None = ALL_DATES,
    ) -> "Network":
        """Build a network from station reports, materializing `value_cols`.

        With `per_day`, a station is a match candidate only on days when it has reports. Reports
        outside `reports_on` (all reports if it is None) are reduced to their station's location.
        """
        df = reports.select(key, "ts", *value_cols, *_LOCATION_KEY)
        if reports_on != ALL_DATES:
            in_range = reports_on.hold() if reports_on else lit(False)
            masked_cols = (
                ["ts", *value_cols] if per_day else ["ts", *value_cols, "local_date"]
            )
            df = df.withColumns(
                {c: when(in_range, col(c)) for c in masked_cols}
            ).distinct()
        dim = Dimension.of(df)
        search = Neighbors(
            dim.rows, [key], metric=metric, by="local_date" if per_day else None
        )
        time_series = dim.narrowed(
            lambda df: df.dropna(subset="ts").drop(*_LOCATION_KEY)
        )
        return cls(key, time_series, search, dim.rows, metric)

    def on_any_day(self, reports_on: Dates | None) -> "Network":
        """Rebuild from the materialized reports, making every station a candidate on all days."""
        value_cols = self.reports.rows.drop(self.key, "ts").columns
        return Network.of(
            self.located, self.key, value_cols, self.metric, False, reports_on
        )

    def values_at(self, df: DataFrame) -> DataFrame:
        """Join reports on station and exact `ts`; unmatched rows get nulls."""
        return self.reports.attach(df, [self.key, "ts"])


@dataclass(frozen=True)
class Stations:
    """The wind and monitor networks used to enrich readings."""

    wind: Network
    monitors: Network

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        region: Region,
        dates: Dates = ALL_DATES,
        store: Store | None = None,
        *,
        wind_values: Sequence[str] = MODEL_WIND_FIELDS,
        monitor_values: Sequence[str] = MODEL_MONITOR_FIELDS,
        metric: Metric = KILOMETRES,
        per_day: bool = True,
        reports_on: Dates | None = ALL_DATES,
    ) -> "Stations":
        """Build both networks from the raw tables in parallel; see `Network.of`."""

        def build_wind_network() -> Network:
            reports = read_wind(spark, data_dir, region, dates, store)
            return Network.of(
                reports, "wban_number", wind_values, metric, per_day, reports_on
            )

        def build_monitor_network() -> Network:
            reports = read_monitor_steps(spark, data_dir, region.zone, dates, store)
            return Network.of(
                reports, "site", monitor_values, metric, per_day, reports_on
            )

        return cls(*run_in_parallel(spark, build_wind_network, build_monitor_network))

    def on_any_day(self, reports_on: Dates | None) -> "Stations":
        """Apply `Network.on_any_day` to both networks without reparsing their sources."""
        tasks = [
            partial(network.on_any_day, reports_on)
            for network in (self.wind, self.monitors)
        ]
        return Stations(*run_in_parallel(self.wind.located.sparkSession, *tasks))

    def assign(
        self, points: DataFrame, coord_cols: Sequence[str] = ("lat", "lon")
    ) -> DataFrame:
        """Add the nearest `wban_number` and `site`, with `station_distance` and `site_distance`."""
        with_station = self.wind.search.nearest(
            points, coord_cols, distance="station_distance"
        )
        return self.monitors.search.nearest(
            with_station, coord_cols, distance="site_distance"
        )

    def match(self, readings: DataFrame) -> DataFrame:
        """Assign each reading its nearest stations, then join their values on `ts`.

        There is no fallback to a farther station if the nearest has no report at that timestamp.
        """
        return self.with_values(self.assign(readings))

    def match_by_place(self, readings: DataFrame) -> DataFrame:
        """Like `match`, but search once per location and date, at the cost of an extra scan."""
        assigned = self.assign(readings.select(*_LOCATION_KEY).distinct())
        return self.with_values(join_lookup(readings, assigned, _LOCATION_KEY))

    def with_values(self, assigned: DataFrame) -> DataFrame:
        """Join the values reported at each row's `ts` by the stations selected in `assign`."""
        return self.monitors.values_at(self.wind.values_at(assigned))
