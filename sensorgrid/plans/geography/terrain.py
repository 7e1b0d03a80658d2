"""Grid construction, water masking, and polygon and raster lookups by position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from sensorgrid.functions.geo import is_valid_position
from sensorgrid.operators.grid import build_grid_cells, with_cell
from sensorgrid.operators.neighborhood import CELL_KEY
from sensorgrid.operators.polygons import join_containing_features
from sensorgrid.operators.rasters import Rasters, no_data_as_zero
from sensorgrid.runtime import run_in_parallel
from sensorgrid.scope import STUDY_REGION, Grid, Region
from sensorgrid.sources.shapes import explode_polygon_rings, explode_ring_edges
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_table

WATER_AREA_NAME = "Open Water"
CENTRE_COLUMNS = ("center_lat", "center_lon")
TERRAIN_FEATURES = ("ndvi", "elevation")
SENSOR_POSITION_KEY = ("sensor_id", "lat", "lon")

# The two satellite scenes, the latitude above which the northern one is used, and their bands.
NORTH_SCENE = "scene_north"
SOUTH_SCENE = "scene_south"
SCENE_BORDER_LAT = 37.94758957156296
SCENE_BANDS = (1, 2, 3)
PATCH_SIDE = 40


def build_water_mask(shapes: DataFrame, grid: Grid) -> DataFrame:
    """Return all cells, flagged `in_water` if the centre is strictly inside a water polygon."""
    cells = build_grid_cells(shapes.sparkSession, grid)
    water = shapes.where(col("area_name") == WATER_AREA_NAME)
    matched = join_containing_features(
        cells.select(*CELL_KEY, *CENTRE_COLUMNS), water, CENTRE_COLUMNS
    )
    water_cells = matched.select(*CELL_KEY, lit(True).alias("in_water")).distinct()
    return cells.join(water_cells, list(CELL_KEY), "left").fillna(False, ["in_water"])


def land_cells(spark: SparkSession, data_dir: str, region: Region) -> DataFrame:
    """Return the indices and centres of the region's land cells."""
    cells = build_water_mask(
        read_raw_table(spark, data_dir, "area_shapes"), region.grid
    )
    return cells.where(~col("in_water")).select(*CELL_KEY, *CENTRE_COLUMNS)


def read_terrain(spark: SparkSession, data_dir: str) -> Rasters:
    """Read the vegetation index (NDVI) and elevation rasters."""
    return Rasters.of(read_raw_table(spark, data_dir, "raster_tiles"), TERRAIN_FEATURES)


def with_terrain_features(
    points: DataFrame, terrain: Rasters, coord_cols: tuple[str, str] = ("lat", "lon")
) -> DataFrame:
    """Add `ndvi` and `elevation`, replacing null and NoData values with 0 as the models expect."""
    filled_cols = {
        name: coalesce(no_data_as_zero(name), lit(0)) for name in TERRAIN_FEATURES
    }
    return terrain.sample(points, coord_cols).withColumns(filled_cols)


def distinct_sensor_positions(archive: DataFrame) -> DataFrame:
    """Return the distinct valid positions reported by each sensor."""
    return archive.where(is_valid_position()).select(*SENSOR_POSITION_KEY).distinct()


def read_scenes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Rasters]:
    """Return the sensor positions tagged with their covering `scene`, and the scene rasters."""
    scene = when(col("lat") > SCENE_BORDER_LAT, NORTH_SCENE).otherwise(SOUTH_SCENE)
    positions = distinct_sensor_positions(
        read_raw_table(spark, data_dir, "sensor_readings")
    ).withColumn("scene", scene)
    tiles = read_raw_table(spark, data_dir, "raster_tiles")
    return positions, Rasters.of(tiles, [NORTH_SCENE, SOUTH_SCENE], SCENE_BANDS)


def build_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    region: Region = STUDY_REGION
) -> DataFrame:
    """Tile the region's bounding box into cells, add the water mask and NDVI, and publish CSV."""
    cells, vegetation = run_in_parallel(
        spark,
        lambda: build_water_mask(
            read_raw_table(spark, data_dir, "area_shapes"), region.grid
        ),
        lambda: Rasters.of(read_raw_table(spark, data_dir, "raster_tiles"), ["ndvi"]),
    )
    return Store(spark, out_dir).publish(
        "grid", vegetation.sample(cells, CENTRE_COLUMNS), "csv"
    )


def area_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the map features into one row per polygon edge."""
    edges = explode_ring_edges(
        explode_polygon_rings(read_raw_table(spark, data_dir, "area_shapes"))
    )
    edge_key = ("feature_id", "polygon_no", "ring_no", "edge_no")
    return edges.select(*edge_key, "area_name", "lon1", "lat1", "lon2", "lat2")


def sensors_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sensor position and its entry count to the map areas that contain it."""
    archive = read_raw_table(spark, data_dir, "sensor_readings").where(
        is_valid_position()
    )
    positions = archive.groupBy(*SENSOR_POSITION_KEY).agg(
        count_distinct("entry_id").alias("n_entries")
    )
    matched = join_containing_features(
        positions, read_raw_table(spark, data_dir, "area_shapes")
    )
    return matched.select(*SENSOR_POSITION_KEY, "feature_id", "area_name", "n_entries")


def sensor_terrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    region: Region = STUDY_REGION
) -> DataFrame:
    """Publish the cell, elevation and vegetation index of every sensor position as CSV."""
    positions = with_cell(
        distinct_sensor_positions(read_raw_table(spark, data_dir, "sensor_readings")),
        region.grid,
    )
    terrain_cols = [no_data_as_zero(name).alias(name) for name in ("elevation", "ndvi")]
    sampled = (
        read_terrain(spark, data_dir)
        .sample(positions)
        .select(*positions.columns, *terrain_cols)
    )
    return Store(spark, out_dir).publish("sensor_terrain", sampled, "csv")


def raster_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a 40x40 three-band satellite patch around every sensor position."""
    positions, scenes = read_scenes(spark, data_dir)
    return scenes.patches(positions, "scene", PATCH_SIDE)
