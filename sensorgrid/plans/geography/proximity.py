"""Proximity searches that match land cells to nearby sensors and stations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, posexplode, row_number

from sensorgrid.functions.arrays import array_to_columns
from sensorgrid.operators.keyed import first_per_key
from sensorgrid.operators.nearest import Neighbors
from sensorgrid.operators.neighborhood import CELL_KEY
from sensorgrid.operators.radius import join_within_radius
from sensorgrid.plans.facts.stations import Stations
from sensorgrid.plans.geography.terrain import (
    CENTRE_COLUMNS,
    TERRAIN_FEATURES,
    land_cells,
    read_terrain,
    with_terrain_features,
)
from sensorgrid.plans.ingest.registry import get_latest_records
from sensorgrid.runtime import run_in_parallel
from sensorgrid.scope import STUDY_REGION, Dates, Region
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_table

N_NEAREST_SENSORS = 5

STATIC_FEATURES_TABLE = "static_features"
STATIC_SCHEMA = """
    x int, y int, center_lat double, center_lon double, ndvi int, elevation int,
    nearest_sensors array<bigint>, closest_site string, closest_station string"""


def _read_current_sensor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = get_latest_records(read_raw_table(spark, data_dir, "sensor_snapshots"))
    return latest.select("sensor_id", "lat", "lon")


def build_cells_with_nearest_sensors(
    spark: SparkSession, data_dir: str, region: Region, k: int = N_NEAREST_SENSORS
) -> DataFrame:
    """Return the land cells with a `sensors` array of their k nearest sensors in the region.

    Co-located sensors, such as a device's two units, are deduplicated by keeping the lowest id.
    """
    in_region = _read_current_sensor_positions(spark, data_dir).where(
        region.box.holds(edges=True)
    )
    sensors = first_per_key(in_region, ["lat", "lon"], "sensor_id")
    cells, sensor_index = run_in_parallel(
        spark,
        lambda: land_cells(spark, data_dir, region),
        lambda: Neighbors(sensors, ["sensor_id", "lat", "lon"], k),
    )
    return sensor_index.listed(cells, "sensors", CENTRE_COLUMNS)


def build_static_features(
    spark: SparkSession,
    data_dir: str,
    region: Region,
    reports_on: Dates | None = None,
    preloaded_stations: Stations | None = None,
) -> tuple[DataFrame, Stations]:
    """Return the static features per land cell, and the stations with reports for `reports_on`.

    The features are terrain and the nearest sensors and stations. Any station that has ever
    reported is a candidate. Pass `preloaded_stations` covering all dates to avoid reparsing
    their sources.
    """

    def read_stations() -> Stations:
        if preloaded_stations:
            return preloaded_stations.on_any_day(reports_on)
        return Stations.read(
            spark, data_dir, region, per_day=False, reports_on=reports_on
        )

    cells, terrain, stations = run_in_parallel(
        spark,
        lambda: build_cells_with_nearest_sensors(spark, data_dir, region),
        lambda: read_terrain(spark, data_dir),
        read_stations,
    )
    features = with_terrain_features(
        stations.assign(cells, CENTRE_COLUMNS), terrain, CENTRE_COLUMNS
    ).select(
        *(*CELL_KEY, *CENTRE_COLUMNS, *TERRAIN_FEATURES),
        col("sensors.sensor_id").alias("nearest_sensors"),
        col("site").alias("closest_site"),
        col("wban_number").alias("closest_station"),
    )
    return features, stations


def static_cell_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Publish the static scoring features of each land cell as CSV."""
    features, _ = build_static_features(spark, data_dir, region)
    published = Store(spark, out_dir).publish(STATIC_FEATURES_TABLE, features, "csv")
    sensor_cols = array_to_columns(
        "nearest_sensors", [f"nn_{rank + 1}" for rank in range(N_NEAREST_SENSORS)]
    )
    return published.select(
        *CELL_KEY,
        *CENTRE_COLUMNS,
        *TERRAIN_FEATURES,
        *sensor_cols,
        "closest_site",
        "closest_station",
    )


def nearest_sensors_per_cell(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = N_NEAREST_SENSORS,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Return the k nearest physical sensors for each land cell, ranked by distance."""
    cells = build_cells_with_nearest_sensors(spark, data_dir, region, k)
    return cells.select(*CELL_KEY, posexplode("sensors").alias("at", "sensor")).select(
        *CELL_KEY,
        (col("at") + 1).alias("nn_rank"),
        "sensor.sensor_id",
        col("sensor.distance").alias("km"),
    )


def coverage_gaps(
    spark: SparkSession, data_dir: str, *, n: int = 6, region: Region = STUDY_REGION
) -> DataFrame:
    """Return the `n` land cells farthest from any sensor, which bound the required search area."""
    sensor = get("sensors", 0)
    gaps = build_cells_with_nearest_sensors(spark, data_dir, region, k=1).select(
        *CELL_KEY,
        sensor["sensor_id"].alias("sensor_id"),
        sensor["distance"].alias("km"),
        F.abs(col("center_lat") - sensor["lat"]).alias("lat_offset"),
        F.abs(col("center_lon") - sensor["lon"]).alias("lon_offset"),
    )
    sort_order = [desc("km"), *CELL_KEY]
    top_gaps = gaps.orderBy(sort_order).limit(n).where(col("km").isNotNull())
    return top_gaps.select(
        row_number().over(Window.orderBy(sort_order)).alias("gap_rank"), "*"
    )


def sensors_within_radius(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_km: float = 1.0,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Join each land cell to all sensors within `radius_km` of its centre."""
    sensors = _read_current_sensor_positions(spark, data_dir)
    cells = land_cells(spark, data_dir, region)
    return join_within_radius(sensors, cells, radius_km, CENTRE_COLUMNS).select(
        *CELL_KEY, "sensor_id", "km"
    )
