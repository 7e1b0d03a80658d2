"""Tests for grid indexing, point-in-polygon joins, raster sampling and the radius join."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sensorgrid import STUDY_REGION, Grid
from sensorgrid.functions.geo import distance_km
from sensorgrid.operators.grid import build_grid_cells, with_cell
from sensorgrid.operators.polygons import join_containing_features
from sensorgrid.operators.radius import join_within_radius
from sensorgrid.operators.rasters import Rasters
from sensorgrid.runtime import create_local_df
from sensorgrid.scope import CORE_BOX
from tests.support import make_raw_table, collect_rows

POINT_SCHEMA = "lat double, lon double"

# Reference geodesic distances (km) from GEODESIC_ORIGIN to six cell centers in CORE_BOX.
GEODESIC_ORIGIN = (37.977034, -122.274083)
GEODESIC_KM = {
    (78, 86): 8.626410946,
    (78, 85): 8.474157729,
    (78, 84): 8.337640800,
    (77, 86): 8.267651134,
    (78, 83): 8.217647147,
    (78, 82): 8.114912503,
}


def test_grid_shapes():
    assert STUDY_REGION.grid.shape == (194, 221)
    assert Grid(CORE_BOX, 500).shape == (79, 87)


def test_cell_centers_and_distances_match_geodesic_values(spark):
    distance_col = distance_km(
        F.col("center_lat"), F.col("center_lon"), *map(lit, GEODESIC_ORIGIN)
    )
    cells = build_grid_cells(spark, Grid(CORE_BOX, 500)).select("x", "y", distance_col)
    actual = {
        (x, y): distance
        for x, y, distance in collect_rows(cells)
        if (x, y) in GEODESIC_KM
    }
    assert actual == pytest.approx(GEODESIC_KM, abs=1e-5)


def test_cell_centers_map_back_to_their_cells(spark):
    cells = build_grid_cells(spark, STUDY_REGION.grid).selectExpr(
        "x AS column", "y AS row", "center_lat AS lat", "center_lon AS lon"
    )
    assert (
        with_cell(cells, STUDY_REGION.grid).where("x = column AND y = row").count()
        == 194 * 221
    )


def test_cells_include_south_and_west_edges_and_last_cells_extend_past_box(spark):
    box = STUDY_REGION.box
    off_grid = [
        (box.south - 1e-9, -122.0),
        (37.5, -121.0),
        (-90.0, 0.0),
        (math.nan, 0.0),
        (None, 0.0),
    ]
    points = create_local_df(
        spark, [(box.south, box.west), (box.north, box.east), *off_grid], POINT_SCHEMA
    )
    cells = collect_rows(with_cell(points, STUDY_REGION.grid).select("x", "y"))
    assert cells == [(0, 0), (193, 220), *[(None, None)] * len(off_grid)]


def test_point_in_polygon_excludes_holes_concavities_and_boundaries(either_spark):
    concave_ring = [[0, 0], [6, 0], [6, 6], [3, 3], [3, 3], [0, 6], [0, 0]]
    hole = [[1, 1], [1, 2], [5, 2], [5, 1], [1, 1]]
    island = [[2, 1.25], [3, 1.25], [3, 1.75], [2, 1.75], [2, 1.25]]
    geometries = [
        {"type": "MultiPolygon", "coordinates": [[concave_ring, hole], [island]]},
        {"type": "Polygon", "coordinates": [[[4, -1], [9, -1], [4, 1.5], [4, -1]]]},
    ]
    features = [
        (i, None, json.dumps(geometry)) for i, geometry in enumerate(geometries)
    ]
    features_df = create_local_df(
        either_spark, features, "feature_id int, area_name string, geojson string"
    )
    feature_ids_by_point = {
        (0.5, 0.5): [0],
        (3.0, 1.0): [0],
        (2.0, 0.5): [0],
        (1.5, 2.5): [0],
        (0.5, 4.5): [0, 1],
        (0.0, 5.0): [1],
    }
    outside = [
        (5.0, 3.0),
        (1.5, 1.5),
        (3.0, 3.0),
        (4.0, 4.0),
        (2.0, 3.0),
        (3.0, 0.0),
        (6.0, -1.0),
    ]
    points = create_local_df(
        either_spark, [*feature_ids_by_point, *outside], POINT_SCHEMA
    )
    actual = collect_rows(
        join_containing_features(points, features_df).drop("area_name")
    )
    assert sorted(actual) == sorted(
        (*point, n) for point, ids in feature_ids_by_point.items() for n in ids
    )


@pytest.fixture
def image():
    return np.random.default_rng(3).integers(-9, 999, (2, 150, 140))


def create_uneven_tiles(spark, image):
    """Tile the image unevenly (0.5-degree pixels, origin 80 N, 10 E), omitting the last tile."""
    metadata = {
        "raster": "r",
        "west": 10.0,
        "north": 80.0,
        "pixel_w": 0.5,
        "pixel_h": 0.5,
    }
    tiles = [
        metadata
        | {"band": band + 1, "row_off": top, "col_off": left}
        | {"height": bottom - top, "width": right - left}
        | {"pixels": image[band, top:bottom, left:right].ravel().tolist()}
        for band in (0, 1)
        for top, bottom in ((0, 3), (3, 100), (100, 150))
        for left, right in ((0, 70), (70, 140))
    ]
    tiles_df = spark.createDataFrame(make_raw_table("raster_tiles", tiles[:-1]))
    return Rasters.of(tiles_df, ["r", "no"], (1, 2))


def create_pixel_points(spark, pixels):
    rows = [(row, col, 80 - row / 2, 10 + col / 2, "r") for row, col in pixels]
    return create_local_df(
        spark, rows, f"down int, across int, {POINT_SCHEMA}, name string"
    )


def test_raster_sampling_returns_containing_pixel_value(either_spark, image):
    inside = [(0, 0), (2, 69), (3, 70), (64, 64), (149, 139)]
    outside = [(-1, 0), (0, 140)]
    points = create_pixel_points(either_spark, inside + outside)
    sampled = (
        create_uneven_tiles(either_spark, image)
        .sample(points)
        .select("down", "across", "r", "no")
    )
    expected = [(*pixel, image[0][pixel], None) for pixel in inside] + [
        (*pixel, None, None) for pixel in outside
    ]
    assert sorted(collect_rows(sampled)) == sorted(expected)


def test_patches_span_tile_boundaries_and_incomplete_patches_are_dropped(
    either_spark, image
):
    valid_centers = [(3, 3), (3, 3), (4, 69), (64, 64), (97, 137), (147, 67)]
    points = create_pixel_points(
        either_spark, [*valid_centers, (2, 50), (50, 138), (120, 100), (98, 68)]
    )
    patches = create_uneven_tiles(either_spark, image).patches(points, "name", 6)
    channels_last = image.transpose(1, 2, 0)
    expected = [
        (row, col, channels_last[row - 3 : row + 3, col - 3 : col + 3].ravel().tolist())
        for row, col in valid_centers
    ]
    assert sorted(collect_rows(patches.select("down", "across", "patch"))) == expected


def test_radius_join_matches_brute_force(either_spark):
    rng = np.random.default_rng(4)
    bounds = [
        ([37, -123], [38, -122]),
        ([89.5, -180], [90, 180]),
        ([0, 179.5], [1, 180.5]),
    ]
    locations = np.concatenate(
        [rng.uniform(low, high, (60, 2)) for low, high in bounds]
    )
    locations[:, 1] = (locations[:, 1] + 180) % 360 - 180
    rows = [(point_id, *coords) for point_id, coords in enumerate(locations.tolist())]
    points = create_local_df(
        either_spark, [*rows, (-1, math.nan, 0.0)], f"point int, {POINT_SCHEMA}"
    )
    centers = create_local_df(
        either_spark, rows[::3], "centre int, north double, east double"
    )
    pairs = join_within_radius(points, centers, 25.0, ["north", "east"]).select(
        "centre", "point"
    )
    assert sorted(collect_rows(pairs)) == [
        (center_id, point_id)
        for center_id, *center_coords in rows[::3]
        for point_id, *point_coords in rows
        if distance_km(*center_coords, *point_coords, math) <= 25
    ]
