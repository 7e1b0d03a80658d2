"""Distributed greedy selection with minimum spacing, for candidate sets too large for one task.

The result matches the sequential algorithm, which accepts a cell if and only if it accepts no
higher-ranked neighbor. A cell can therefore be resolved as soon as all its higher-ranked neighbors
are, regardless of processing order (Blelloch, Fineman and Shun, 2012). In each round, every tile
processes its own cells with a halo of surrounding cells, and defers any that depend on an
unresolved halo cell. The tile grid shifts between rounds so that no boundary blocks progress long.
"""

from collections.abc import Sequence
from itertools import count, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, explode, floor, lit, sequence, when

from sensorgrid.functions.geo import degree_distance
from sensorgrid.operators.keyed import Dimension
from sensorgrid.operators.shaping import union_all
from sensorgrid.runtime import IterationCheckpointer, materialize

CANDIDATE_SORT_KEYS = [("score", "descending"), ("x", "ascending"), ("y", "ascending")]

_OPEN, _ACCEPTED, _REFUSED = range(3)
_TILE_SHIFTS = (0, 1 / 3, 2 / 3)


class NeighborIndex:
    """Latitude-sorted index for finding the neighbors of a cell."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray) -> None:
        self._lat = lat
        self._lon = lon
        self._by_lat = np.argsort(lat)
        self._lats = lat[self._by_lat]

    def of(self, cell: int, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the cells within `radius` of `cell` in latitude."""
        lat, lon = self._lat[cell], self._lon[cell]
        start = self._lats.searchsorted(lat - radius)
        max_lat = lat + radius
        neighbors = self._by_lat[start : self._lats.searchsorted(max_lat, "right")]
        return neighbors, degree_distance(
            lat, lon, self._lat[neighbors], self._lon[neighbors], np
        )


def select_in_rounds(
    candidates: DataFrame,
    view_key: Sequence[str],
    spacing_degrees: float,
    tile_degrees: float,
) -> DataFrame:
    """Return the accepted candidates, each with the number of spacing `halvings` at acceptance.

    `view_key` must include `q`, and each view must have more than q candidates. Each spacing level
    runs to completion, so the caller must take the first q per view by halvings and then by rank.
    """
    cells = candidates.withColumns({"_state": lit(_OPEN), "halvings": lit(0)})
    is_accepted = col("_state") == _ACCEPTED
    accepted_dfs = []
    with IterationCheckpointer() as checkpointer:
        for halvings in count():
            cells = _run_rounds_until_resolved(
                cells,
                view_key,
                spacing_degrees / 2**halvings,
                tile_degrees,
                checkpointer,
            )
            accepted_dfs.append(
                materialize(cells.where(is_accepted & (cells.halvings == halvings)))
            )
            accepted_counts = cells.groupBy(*view_key).agg(
                count_if(is_accepted).alias("_n")
            )
            incomplete_views = Dimension.of(accepted_counts.where("_n < q").drop("_n"))
            if not incomplete_views.n_rows:
                return union_all(*accepted_dfs).drop("_state")
            reset_cols = {
                name: when(is_accepted, col(name)).otherwise(value)
                for name, value in (("_state", _OPEN), ("halvings", halvings + 1))
            }
            cells = incomplete_views.attach(cells, view_key, "left_semi").withColumns(
                reset_cols
            )


def _run_rounds_until_resolved(
    cells: DataFrame,
    view_key: Sequence[str],
    spacing: float,
    tile_degrees: float,
    checkpointer: IterationCheckpointer,
) -> DataFrame:
    """Run rounds until every cell is accepted or rejected, and return the updated cells."""
    schema = cells.schema

    def resolve_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(CANDIDATE_SORT_KEYS)
        arrays = (tile[name].to_numpy() for name in ("lat", "lon", "_state", "_own"))
        states = pa.array(_resolve_tile_states(*arrays, spacing))
        tile = tile.set_column(tile.schema.get_field_index("_state"), "_state", states)
        return tile.filter(tile["_own"]).select(schema.names)

    for shift in cycle(_TILE_SHIFTS):
        tiled = cells.withColumn("_own", lit(True))
        for axis in ("lat", "lon"):
            first_tile, owner_tile, last_tile = (
                floor((col(axis) + offset) / tile_degrees + shift)
                for offset in (-spacing, 0, spacing)
            )
            tiled = tiled.withColumn(
                f"_{axis}", explode(sequence(first_tile, last_tile))
            )
            tiled = tiled.withColumn(
                "_own", col("_own") & (col(f"_{axis}") == owner_tile)
            )
        updated = tiled.groupBy(*view_key, "_lat", "_lon").applyInArrow(
            resolve_tile, schema
        )
        unresolved = Observation()
        cells = checkpointer.store(
            updated.observe(unresolved, count_if(col("_state") == _OPEN).alias("n"))
        )
        if not unresolved.get["n"]:
            return cells


def _resolve_tile_states(
    lat: np.ndarray,
    lon: np.ndarray,
    states: np.ndarray,
    is_owned: np.ndarray,
    spacing: float,
) -> np.ndarray:
    """Return the states of a tile's ranked cells after resolving as many owned cells as possible."""
    neighbor_index, states, is_blocked = (
        NeighborIndex(lat, lon),
        states.copy(),
        ~is_owned,
    )

    def find_conflicts(cell: int) -> np.ndarray:
        neighbors, distances = neighbor_index.of(cell, spacing)
        return neighbors[(distances < spacing) & (states[neighbors] == _OPEN)]

    for cell in np.flatnonzero((states == _ACCEPTED) & (_OPEN in states)):
        states[find_conflicts(cell)] = _REFUSED
    for cell in np.flatnonzero(states == _OPEN):
        if states[cell] == _OPEN and is_blocked[cell]:
            is_blocked[find_conflicts(cell)] = True
        elif states[cell] == _OPEN:
            states[cell] = _ACCEPTED
            states[find_conflicts(cell)] = _REFUSED
    return states
