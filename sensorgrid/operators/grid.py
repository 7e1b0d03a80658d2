"""Map grid operations: building cells, assigning points to cells and expanding cells by hour."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    timestamp_seconds,
    when,
)

from sensorgrid.functions.geo import from_mercator, is_valid_position, to_mercator
from sensorgrid.runtime import get_shuffle_partitions
from sensorgrid.scope import Grid

_CELLS_PER_TASK = 100_000


def _mercator_origin(grid: Grid) -> tuple[Column, Column]:
    # Computed in Spark like all other positions, so a point on the box edge has offset exactly 0.
    return to_mercator(lit(float(grid.box.south)), lit(float(grid.box.west)))


def build_grid_cells(spark: SparkSession, grid: Grid) -> DataFrame:
    """Return every cell with its bounds in degrees and its centre, the midpoint of those bounds."""
    n_columns, n_rows = grid.shape
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_columns * n_rows / _CELLS_PER_TASK),
    )
    cells = spark.range(0, n_columns * n_rows, 1, n_partitions).select(
        expr(f"id div {n_rows}").cast("int").alias("x"),
        (col("id") % n_rows).cast("int").alias("y"),
    )
    west, south = _mercator_origin(grid)
    (min_lat, min_lon), (max_lat, max_lon) = (
        from_mercator(
            west + (cells.x + edge) * grid.cell_m,
            south + (cells.y + edge) * grid.cell_m,
        )
        for edge in (0, 1)
    )
    bounds = {
        "min_lat": min_lat,
        "max_lat": max_lat,
        "min_lon": min_lon,
        "max_lon": max_lon,
    }
    centre = {
        f"center_{axis}": (col(f"min_{axis}") + col(f"max_{axis}")) / 2
        for axis in ("lat", "lon")
    }
    return cells.withColumns(bounds).withColumns(centre)


def with_cell(points: DataFrame, grid: Grid) -> DataFrame:
    """Add the `x`, `y` indices of the cell containing each `lat`, `lon`, without a join.

    Cells include their south and west edges. Both indices are null for points outside the grid.
    """
    offsets = zip(
        to_mercator(col("lat"), col("lon")), _mercator_origin(grid), strict=True
    )
    x, y = (floor((metres - origin) / grid.cell_m) for metres, origin in offsets)
    on_grid = is_valid_position() & grid.has_cell()
    indexed = points.withColumns({"x": x, "y": y})
    return indexed.withColumns(
        {axis: when(on_grid, col(axis).cast("int")) for axis in "xy"}
    )


def cross_join_hours(cells: DataFrame, epoch_seconds: Sequence[int]) -> DataFrame:
    """Repartition the cells, then cross join them with a short list of timestamps as `ts`."""
    timestamps = lit(np.array(epoch_seconds, dtype=np.int64))
    repartitioned = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), "x", "y"
    )
    return repartitioned.withColumn("ts", explode(timestamps)).withColumn(
        "ts", timestamp_seconds("ts")
    )
