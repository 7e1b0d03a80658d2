"""Spatial join of locations within a given distance of each other, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, lit, sequence

from sensorgrid.functions.geo import (
    EQUATOR_RADIUS_KM,
    FLATTENING,
    distance_km,
    is_valid_position,
    unit_vector,
)
from sensorgrid.operators.keyed import join_lookup
from sensorgrid.operators.shaping import evaluate_once

_AXES = ("u", "v", "w")
_CUBE_KEY = tuple(f"_cube_{axis}" for axis in _AXES)


def _with_unit_vector(df: DataFrame, at: Sequence[str], prefix: str) -> DataFrame:
    vector = zip(_AXES, unit_vector(*(col(name) for name in at)), strict=True)
    return df.where(is_valid_position(*at)).withColumns(
        {f"{prefix}{axis}": v for axis, v in vector}
    )


def join_within_radius(
    points: DataFrame,
    centres: DataFrame,
    radius_km: float,
    centre_coord_cols: Sequence[str],
    point_coord_cols: Sequence[str] = ("lat", "lon"),
) -> DataFrame:
    """Join points to centres at most `radius_km` away, returning both tables' columns and `km`.

    Unit vectors are bucketed into 3D cubes, so the poles and the date line need no special case.
    Each centre is replicated to the cubes its search radius overlaps (at most eight). Each point
    is in exactly one cube, so no pair is duplicated and `points` should be the larger table.
    """
    max_chord = radius_km / (EQUATOR_RADIUS_KM * (1 - FLATTENING)) + 1e-12
    cube_size = 2 * max_chord
    centres_df = _with_unit_vector(centres, centre_coord_cols, "_centre_")
    points_df = _with_unit_vector(points, point_coord_cols, "_")
    squared_chord = lit(0.0)
    for axis, cube_col in zip(_AXES, _CUBE_KEY, strict=True):
        centre = col(f"_centre_{axis}")
        point = col(f"_{axis}")
        cube_range = sequence(
            floor((centre - max_chord) / cube_size),
            floor((centre + max_chord) / cube_size),
        )
        centres_df = centres_df.withColumn(cube_col, explode(cube_range))
        points_df = points_df.withColumn(cube_col, floor(point / cube_size))
        squared_chord += (centre - point) * (centre - point)
    candidates = join_lookup(points_df, centres_df, _CUBE_KEY, "inner").where(
        squared_chord <= max_chord * max_chord
    )
    km = distance_km(*(col(name) for name in (*centre_coord_cols, *point_coord_cols)))
    pairs = evaluate_once(candidates.select(*centres.columns, *points.columns), km=km)
    return pairs.where(col("km") <= radius_km)
