"""Neighbourhood aggregations on the grid: neighbour vectors and distance-weighted sums.

Readings are pre-aggregated to one row per cell and timestamp, which removes skew from dense cells.
Those rows are shuffled once, by block of cells, and exploded to their neighbours within each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
)

from sensorgrid.functions.clock import SLOT_MINUTES, add_minutes
from sensorgrid.operators.keyed import Dimension
from sensorgrid.runtime import get_shuffle_partitions

CELL_KEY = ("x", "y")
CELL_TIME_KEY = ("ts", "x", "y")

_BLOCK_CELLS = 32


def offsets(radius: int, *, centre: bool = True) -> list[tuple[int, int]]:
    """Return the (dx, dy) offsets of a square neighbourhood in slot order: by dx, then dy."""
    steps = range(-radius, radius + 1)
    return [(dx, dy) for dx in steps for dy in steps if centre or (dx, dy) != (0, 0)]


def slot_names(prefix: str, radius: int, *, centre: bool = True) -> list[str]:
    """Return the column name for each slot of a neighbourhood."""
    return [f"{prefix}_{slot}" for slot in range(len(offsets(radius, centre=centre)))]


RADIUS = 2
NEIGHBOR_COLUMNS = slot_names("neighbor", RADIUS)
RING_COLUMNS = slot_names("ring", RADIUS, centre=False)


def aggregate_by_cell(readings: DataFrame, value_col: str) -> DataFrame:
    """Compute the `total`, count `n` and `mean` of `value_col` per timestamp and cell."""
    return (
        readings.groupBy(*CELL_TIME_KEY)
        .agg(F.sum(value_col).alias("total"), count(value_col).alias("n"))
        .withColumn("mean", try_divide("total", "n"))
    )


def _aggregate_neighborhood(
    sources: DataFrame,
    radius: int,
    by: Sequence[str],
    aggregates: Sequence[Column],
    output_cells: Dimension | None = None,
) -> DataFrame:
    """Aggregate, for each cell, over the source rows at most `radius` cells away in x and in y.

    Aggregates can reference a source's offset as `dx` and `dy`. `sources` must have one row per
    cell and `by` key, which bounds each task group to one block plus its halo. If `output_cells`
    is given, only those cells are returned.
    """
    block_cols = [f"_block_{axis}" for axis in CELL_KEY]
    for axis, block_col in zip(CELL_KEY, block_cols, strict=True):
        first, last = (
            floor((col(axis) + offset) / _BLOCK_CELLS) for offset in (-radius, radius)
        )
        sources = sources.withColumn(
            block_col, explode(sequence(first, last).cast("array<int>"))
        )
    exploded = sources.repartition(
        get_shuffle_partitions(sources.sparkSession), *by, *block_cols
    )
    for axis, block_col in zip(CELL_KEY, block_cols, strict=True):
        block_start = col(block_col) * _BLOCK_CELLS
        target_range = sequence(
            greatest(col(axis) - radius, block_start),
            least(col(axis) + radius, block_start + _BLOCK_CELLS - 1),
        )
        exploded = exploded.withColumn("_target", explode(target_range))
        exploded = exploded.withColumns({f"d{axis}": col(axis) - col("_target")})
        exploded = exploded.drop(axis).withColumnRenamed("_target", axis)
    if output_cells:
        exploded = output_cells.attach(exploded, CELL_KEY, "left_semi")
    return (
        exploded.groupBy(*by, *block_cols, *CELL_KEY).agg(*aggregates).drop(*block_cols)
    )


def _value_at_offset(value_col: str, dx: int, dy: int, output_col: str) -> Column:
    return expr(
        f"coalesce(max(if(dx = {dx} AND dy = {dy}, {value_col}, NULL)), 0) AS {output_col}"
    )


def _slot_aggregates(prefix: str, radius: int, *, centre: bool = True) -> list[Column]:
    slots = zip(
        offsets(radius, centre=centre),
        slot_names(prefix, radius, centre=centre),
        strict=True,
    )
    return [_value_at_offset("mean", dx, dy, name) for (dx, dy), name in slots]


def _occupied_cells(readings: DataFrame) -> Dimension:
    return Dimension.of(readings.select(*CELL_KEY).distinct())


def compute_neighbor_means(cell_stats: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return the neighbouring cell means per `ts` and cell near a reading; empty cells are 0."""
    return _aggregate_neighborhood(
        cell_stats.select(*CELL_TIME_KEY, "mean"),
        radius,
        ["ts"],
        _slot_aggregates("neighbor", radius),
    )


def aggregate_positive_neighbors(
    cell_stats: DataFrame, radius: int = RADIUS
) -> DataFrame:
    """Return the count `n` and `mean` of nearby positive means, per `ts` and cell that has any."""
    positive = cell_stats.where(col("mean") > 0).select(*CELL_TIME_KEY, "mean")
    return _aggregate_neighborhood(
        positive, radius, ["ts"], [count("*").alias("n"), avg("mean").alias("mean")]
    )


def with_leave_one_out_means(
    readings: DataFrame,
    value_col: str,
    radius: int = RADIUS,
    *,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add the neighbouring cell means to each reading, excluding the reading from its own cell.

    If `readings` only adds columns to a stored table, pass that as `stored` to aggregate it instead.
    """
    neighbor_cols = slot_names("neighbor", radius)
    stored = readings if stored is None else stored
    centre_aggs = [
        _value_at_offset("total", 0, 0, "_total"),
        _value_at_offset("n", 0, 0, "_n"),
    ]
    aggregates = [*_slot_aggregates("neighbor", radius), *centre_aggs]
    neighbor_means = _aggregate_neighborhood(
        aggregate_by_cell(stored, value_col),
        radius,
        ["ts"],
        aggregates,
        _occupied_cells(stored),
    )
    leave_one_out_mean = try_divide(col("_total") - col(value_col), col("_n") - 1)
    return (
        readings.join(neighbor_means, list(CELL_TIME_KEY), "left")
        .withColumn(
            neighbor_cols[len(neighbor_cols) // 2],
            coalesce(leave_one_out_mean, lit(0.0)),
        )
        .select(*readings.columns, *neighbor_cols)
    )


def with_lagged_ring_means(
    readings: DataFrame,
    sources: DataFrame,
    value_col: str,
    lags: Sequence[int] = (0,),
    radius: int = RADIUS,
) -> DataFrame:
    """Return one row per reading and `lag_steps`, with the surrounding cell means of `sources`.

    The reading's own cell is excluded. Lags are measured in ten-minute steps into the past.
    """
    if min(lags) < 0:
        raise ValueError(f"a lag of {min(lags)} steps would look ahead")
    aggregates = _slot_aggregates("ring", radius, centre=False)
    cell_means = aggregate_by_cell(sources, value_col).select(*CELL_TIME_KEY, "mean")
    ring_means = _aggregate_neighborhood(
        cell_means, radius, ["ts"], aggregates, _occupied_cells(readings)
    )
    lagged = readings.withColumn("lag_steps", explode(lit(list(lags))))
    lagged = lagged.withColumn(
        "_then", add_minutes("ts", col("lag_steps") * -SLOT_MINUTES)
    )
    joined = lagged.join(
        ring_means.withColumnRenamed("ts", "_then"), ["_then", *CELL_KEY], "left"
    )
    ring_cols = slot_names("ring", radius, centre=False)
    return joined.select(*readings.columns, "lag_steps", *ring_cols).fillna(
        0.0, ring_cols
    )


def sum_distance_weighted(
    cells: DataFrame,
    value_col: str,
    radius: int,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum value / (1 + distance) over the neighbourhood of each cell near a non-zero value."""
    sources = cells.where(col(value_col) != 0).select(*by, *CELL_KEY, value_col)
    distance = sqrt(col("dx") * col("dx") + col("dy") * col("dy"))
    return _aggregate_neighborhood(
        sources, radius, by, [F.sum(col(value_col) / (1 + distance)).alias(output_col)]
    )


def convolve(
    cells: DataFrame,
    value_col: str,
    radius: int,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the result of `sum_distance_weighted` to every cell; missing cells contribute nothing.

    Each `by` group is treated as a separate grid.
    """
    weighted_sums = sum_distance_weighted(cells, value_col, radius, output_col, by)
    return cells.join(weighted_sums, [*by, *CELL_KEY], "left").fillna(0.0, [output_col])
