"""Top-k cell selection for many map views, with an optional minimum spacing."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from sensorgrid.operators.keyed import Dimension, join_lookup
from sensorgrid.operators.ranking import running_total
from sensorgrid.operators.spaced_rounds import (
    CANDIDATE_SORT_KEYS,
    NeighborIndex,
    select_in_rounds,
)
from sensorgrid.runtime import materialize, get_shuffle_partitions

VIEW_KEY = ["sw_lat", "sw_lon", "ne_lat", "ne_lon", "q"]
SITE_COLUMNS = ["x", "y", "lat", "lon", "score"]

# The maximum number of cells that a single task ranks or selects from.
MAX_CELLS_PER_TASK = 250_000

_CELLS_PER_TILE = 256
_PICKS_PER_BATCH = 250_000

_TILE_KEY = ["_lat_tile", "_lon_tile"]
_TIER_KEY = [*_TILE_KEY, "_tier"]


@dataclass(frozen=True)
class SpacingConstraint:
    """Minimum distance between picks, in degrees, and the maximum cells that one pick excludes.

    Greedy selection of q picks either finishes within the top q * `rules_out` candidates or runs
    out of candidates, so truncating the ranking there does not change the result.
    """

    degrees: float = 0.0
    rules_out: int = 1

    def pick(self, lat: np.ndarray, lon: np.ndarray, q: int) -> np.ndarray:
        """Return the indices selected from the ranked candidates, in selection order."""
        return self.walk(lat, lon, q)[0]

    def walk(self, lat: np.ndarray, lon: np.ndarray, q: int) -> np.ndarray:
        """Select greedily and return two rows: the indices and each one's spacing halving count."""
        if len(lat) <= q or not self.degrees:
            return np.outer([1, 0], np.arange(min(q, len(lat))))
        neighbor_index = NeighborIndex(lat, lon)
        picks = []
        # Distance to the nearest pick; only picks within the spacing at the time are sure to count.
        min_distance = np.full(len(lat), np.inf)
        for halvings in count():
            spacing = math.ldexp(self.degrees, -halvings)
            for candidate in np.flatnonzero(min_distance >= spacing).tolist():
                if min_distance[candidate] < spacing:
                    continue
                picks.append((candidate, halvings))
                if len(picks) == q:
                    return np.transpose(picks)
                neighbors, distances = neighbor_index.of(candidate, spacing)
                min_distance[neighbors] = np.minimum(min_distance[neighbors], distances)
                min_distance[candidate] = -1


def candidate_sort_order() -> list[Column]:
    """Return the candidate sort order: score descending, then x and y ascending."""
    return [desc("score"), asc("x"), asc("y")]


def select_sites(
    views: DataFrame,
    cells: DataFrame,
    spacing: SpacingConstraint,
    task_cells: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Select up to `q` scored cells strictly inside the bounding box of each row of `views`.

    Candidates are visited in rank order and accepted unless closer than the spacing to an earlier
    pick. When they run out, the spacing is halved. Adds `n_candidates`, a 1-based `pick`, the
    cell's columns and the effective `spacing`, which is null if all candidates are selected.
    `task_cells` roughly caps a view's cells per task; it affects the plan but not the result.
    """
    has_area = (col("sw_lat") < col("ne_lat")) & (col("sw_lon") < col("ne_lon"))
    valid_views = views.where(has_area & (col("q") > 0))
    cell_dim = Dimension.of(cells.select(SITE_COLUMNS))
    distinct_views = valid_views.select(VIEW_KEY).distinct()
    if spacing.degrees and cell_dim.is_small and cell_dim.n_rows <= task_cells:
        selected = _select_from_broadcast(distinct_views, cell_dim.rows, spacing)
    else:
        selected = _select_from_tiles(distinct_views, cell_dim, spacing, task_cells)
    picks = join_lookup(valid_views, selected, VIEW_KEY, "inner")
    effective_spacing = when(
        col("n_candidates") > col("q"), spacing.degrees / F.pow(2, "halvings")
    )
    return picks.select(
        *views.columns,
        "n_candidates",
        "pick",
        *SITE_COLUMNS,
        effective_spacing.alias("spacing"),
    )


def _select_from_broadcast(
    views: DataFrame, cells: DataFrame, spacing: SpacingConstraint
) -> DataFrame:
    """Select sites from a broadcast ranking; each distinct view scans only its latitude band."""
    spark = cells.sparkSession
    ranking = spark.sparkContext.broadcast(cells.toArrow().sort_by(CANDIDATE_SORT_KEYS))
    added_fields = StructType.fromDDL("n_candidates bigint, pick int, halvings bigint")
    schema = StructType([*views.schema, *added_fields, *cells.schema])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_arrays = [values.combine_chunks() for values in ranking.value.columns]
        lat = ranking.value["lat"].to_numpy()
        lon = ranking.value["lon"].to_numpy()
        lat_order = np.argsort(lat)
        sorted_lat = lat[lat_order]
        lon_by_lat = lon[lat_order]

        def select_for_view(
            south: float, west: float, north: float, east: float, q: int
        ) -> tuple:
            band = slice(
                sorted_lat.searchsorted(south, "right"), sorted_lat.searchsorted(north)
            )
            inside = lat_order[band][
                (lon_by_lat[band] > west) & (lon_by_lat[band] < east)
            ]
            limit = q * spacing.rules_out
            top_k = np.sort(
                np.partition(inside, limit)[:limit] if limit < len(inside) else inside
            )
            picks, halvings = spacing.walk(lat[top_k], lon[top_k], q)
            return len(inside), top_k[picks], halvings

        for batch in batches:
            chunk_ids = (
                np.cumsum(np.minimum(batch["q"].to_numpy(), len(lat)))
                // _PICKS_PER_BATCH
            )
            _, starts, sizes = np.unique(
                chunk_ids, return_index=True, return_counts=True
            )
            for chunk in map(batch.slice, starts, sizes):
                results = map(
                    select_for_view, *chunk.select(VIEW_KEY).to_pydict().values()
                )
                counts, selected, halvings = zip(*results, strict=True)
                view_idx = np.repeat(
                    np.arange(len(chunk)), [len(picks) for picks in selected]
                )
                pick = (
                    np.arange(len(view_idx)) - np.searchsorted(view_idx, view_idx) + 1
                ).astype(np.int32)
                sites = [
                    values.take(np.concatenate(selected)) for values in cell_arrays
                ]
                added_arrays = np.take(counts, view_idx), pick, np.concatenate(halvings)
                yield pa.record_batch(
                    [*chunk.take(view_idx).columns, *added_arrays, *sites], schema.names
                )

    return views.repartition(get_shuffle_partitions(spark), *views.columns).mapInArrow(
        process_partition, schema
    )


def _assign_tiles(views: DataFrame, cells: Dimension) -> tuple[DataFrame, DataFrame]:
    """Explode each view into one row per overlapping tile, and assign each cell to its tile."""
    cells_per_tile = max(_CELLS_PER_TILE, cells.n_rows**0.5)
    tiles_per_side = max(1, round((cells.n_rows / cells_per_tile) ** 0.5))
    tiled = cells.rows
    extent = tiled.agg(
        *[struct(F.min(axis), F.max(axis)) for axis in ("lat", "lon")]
    ).first()
    for axis, (low, high) in zip(("lat", "lon"), extent, strict=True):
        low, high = low or 0.0, high or 0.0
        tile_size = (high - low) / tiles_per_side or 1.0
        cell_tile, first_tile, last_tile = (
            floor((least(greatest(name, lit(low)), lit(high)) - low) / tile_size)
            for name in (axis, f"sw_{axis}", f"ne_{axis}")
        )
        tiled = tiled.withColumn(f"_{axis}_tile", cell_tile)
        views = views.withColumn(
            f"_{axis}_tile", explode(sequence(first_tile, last_tile))
        )
    return views, tiled


def prune_candidates(
    views: DataFrame, cells: Dimension, limit: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the cells that may rank in each distinct view's top `limit`, and its `n_candidates`.

    Each tile's cells are bucketed by rank into tiers of size 1, 2, 4 and so on. The sizes and worst
    cells of the tiers fully inside a view give a threshold that at least `limit` cells meet. Only
    the tiers whose best cell meets that threshold are returned for the view.
    """
    views, tiled = _assign_tiles(views, cells)
    tier = floor(
        log2(
            row_number().over(
                Window.partitionBy(*_TILE_KEY).orderBy(candidate_sort_order())
            )
        )
    )
    tiled = materialize(tiled.withColumn("_tier", tier))
    sort_key = struct((-col("score")).alias("loss"), "x", "y")
    bounds = {"_south": F.min("lat"), "_north": F.max("lat")}
    bounds |= {"_west": F.min("lon"), "_east": F.max("lon")}
    tier_aggs = bounds | {
        "_n": F.count("*"),
        "_best": F.min(sort_key),
        "_worst": F.max(sort_key),
    }
    tiers = tiled.groupBy(_TIER_KEY).agg(
        *(value.alias(name) for name, value in tier_aggs.items())
    )

    overlaps = (
        "sw_lat < _north AND _south < ne_lat AND sw_lon < _east AND _west < ne_lon"
    )
    is_contained = expr(
        "sw_lat < _south AND _north < ne_lat AND sw_lon < _west AND _east < ne_lon"
    )
    view_window = Window.partitionBy(*VIEW_KEY)
    running_count = F.sum(when(is_contained, col("_n"))).over(
        view_window.orderBy("_worst")
    )
    threshold = F.min(when(col("_sure_of") >= limit, col("_worst"))).over(view_window)
    view_tiers = (
        join_lookup(views, tiers, _TILE_KEY, "inner")
        .where(overlaps)
        .withColumn("_sure_of", running_count)
    )
    meets_threshold = coalesce(col("_best") <= threshold, lit(True)).alias("_contends")
    view_tiers = materialize(
        view_tiers.select(
            *VIEW_KEY, *_TIER_KEY, "_n", is_contained.alias("_whole"), meets_threshold
        )
    )

    def join_cells(df: DataFrame) -> DataFrame:
        inside = "sw_lat < lat AND lat < ne_lat AND sw_lon < lon AND lon < ne_lon"
        return df.join(tiled, _TIER_KEY).where(inside).select(*VIEW_KEY, *SITE_COLUMNS)

    border_cells = join_cells(view_tiers.where("NOT _whole")).select(
        *VIEW_KEY, lit(1).alias("_n")
    )
    counts = (
        view_tiers.where("_whole")
        .select(*VIEW_KEY, "_n")
        .union(border_cells)
        .groupBy(VIEW_KEY)
    )
    return join_cells(view_tiers.where("_contends")), counts.agg(
        F.sum("_n").alias("n_candidates")
    )


def _select_from_tiles(
    views: DataFrame, cells: Dimension, spacing: SpacingConstraint, task_cells: int
) -> DataFrame:
    """Select sites for distinct views via `prune_candidates`; only a spacing needs Python UDFs."""
    limit = col("q").cast("bigint") * spacing.rules_out
    candidates, counts = prune_candidates(views, cells, limit)
    if cells.n_rows <= task_cells:
        return _select_per_view(candidates, counts, limit, spacing)
    counts = materialize(counts)
    is_large = least(limit, "n_candidates") > task_cells
    large_views = Dimension.of(counts.where(is_large))
    picks = _select_per_view(
        large_views.attach(candidates, VIEW_KEY, "left_anti"), counts, limit, spacing
    )
    if not large_views.n_rows:
        return picks
    large_view_candidates = materialize(
        large_views.attach(candidates, VIEW_KEY, "inner")
    )
    return picks.unionByName(
        _select_distributed(large_view_candidates, spacing, task_cells)
    )


def _select_per_view(
    candidates: DataFrame, counts: DataFrame, limit: Column, spacing: SpacingConstraint
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*VIEW_KEY).orderBy(candidate_sort_order())
    )
    ranked = (
        candidates.withColumn("pick", rank)
        .where(col("pick") <= limit)
        .join(counts, VIEW_KEY)
    )
    unspaced = ranked.withColumn("halvings", lit(0).cast("bigint"))
    if not spacing.degrees:
        return unspaced

    def apply_spacing(group: pa.Table) -> pa.Table:
        ordered = group.sort_by("pick")
        lat = ordered["lat"].to_numpy()
        lon = ordered["lon"].to_numpy()
        picks, halvings = spacing.walk(lat, lon, ordered["q"][0].as_py())
        selected = ordered.take(picks).append_column("halvings", pa.array(halvings))
        pick_numbers = ordered["pick"].slice(0, len(selected))
        return selected.set_column(
            selected.schema.get_field_index("pick"), "pick", pick_numbers
        )

    return ranked.groupBy(*VIEW_KEY).applyInArrow(apply_spacing, unspaced.schema)


def _select_distributed(
    candidates: DataFrame, spacing: SpacingConstraint, task_cells: int
) -> DataFrame:
    """Select sites for views that may need to scan more cells than fit in one task."""
    accepted = candidates.withColumn("halvings", lit(0))
    if spacing.degrees:
        # One pick excludes at most the cells in a square whose side is twice the spacing.
        tile_degrees = spacing.degrees * max(
            2 * math.sqrt(task_cells / spacing.rules_out) - 2, 2
        )
        needs_spacing = col("n_candidates") > col("q")
        spaced = select_in_rounds(
            candidates.where(needs_spacing), VIEW_KEY, spacing.degrees, tile_degrees
        )
        accepted = accepted.where(~needs_spacing).unionByName(spaced)
    numbered = running_total(
        accepted, ["halvings", *candidate_sort_order()], by=VIEW_KEY
    ).where("running <= q")
    return numbered.select(*accepted.columns, col("running").cast("int").alias("pick"))
