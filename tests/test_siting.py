"""Site selection tests against brute-force reference implementations."""

import math
from collections import defaultdict

import numpy as np
import pytest

from sensorgrid import STUDY_REGION, Box, Grid, jobs
from sensorgrid.operators.grid import build_grid_cells
from sensorgrid.operators.selection import SpacingConstraint, select_sites
from sensorgrid.plans.siting.placement import select_sites_greedily
from sensorgrid.plans.siting.summary import with_coverage
from sensorgrid.runtime import create_local_df
from tests.support import collect_rows

CELL_SCHEMA = "x int, y int, lat double, lon double, score double"
VIEW_SCHEMA = (
    "id int, sw_lat double, sw_lon double, ne_lat double, ne_lon double, q int"
)


def walk(ranked, q, spacing):
    """Greedily select up to q spaced cells from (x, y, lat, lon, ...) tuples sorted best first."""
    if len(ranked) <= q:
        return ranked
    selected = []
    while len(selected) < q:
        for cell in ranked:
            meets_spacing = all(
                math.dist(cell[2:4], site[2:4]) >= spacing for site in selected
            )
            if meets_spacing and cell not in selected:
                selected.append(cell)
            if len(selected) == q:
                break
        spacing /= 2
    return selected


def brute_force_select_sites(cells, box, n_sites):
    """Select from cells (x, y, lat, lon, preds, n_neighbors), recomputing all coverage per step."""
    x, y, lat, lon, preds, neighbors = (
        np.array(column) for column in zip(*cells, strict=True)
    )
    available = (
        (lat > box.south) & (lat < box.north) & (lon > box.west) & (lon < box.east)
    )
    neighbor_grid = np.zeros((x.max() + 11, y.max() + 11))
    selected = []
    while len(selected) < n_sites and available.any():
        neighbor_grid[x + 5, y + 5] = neighbors
        coverage = sum(
            neighbor_grid[x + 5 + dx, y + 5 + dy] / (1 + math.hypot(dx, dy))
            for dx in range(-5, 6)
            for dy in range(-5, 6)
        )
        pollution, coverage_gap = (
            (v - v.min()) / (np.ptp(v) or 1) for v in (preds, 1 - coverage)
        )
        score = (0.8 * pollution + 0.2 * coverage_gap).round(9)
        best = np.lexsort((y, x, -score, ~available))[0]
        selected.append(
            (len(selected) + 1, x[best], y[best], pytest.approx(score[best], abs=2e-9))
        )
        available[best] = False
        neighbors = neighbors + ((abs(x - x[best]) <= 2) & (abs(y - y[best]) <= 2))
    return selected


def test_spacing_halves_when_candidates_are_exhausted():
    lon = np.array([0, 0.012, 0.05, 0.001])
    assert SpacingConstraint(0.02).pick(np.zeros(4), lon, 3).tolist() == [0, 2, 1]
    assert SpacingConstraint(0.02).pick(np.zeros(4), lon, 4).tolist() == [0, 1, 2, 3]
    assert SpacingConstraint(0.02).pick(np.zeros(4), np.zeros(4), 3).tolist() == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize("spacing", [0.0, 0.02])
def test_select_sites_matches_brute_force(either_spark, spacing):
    grid = Grid(Box(37.0, 37.12, -122.0, -121.85), 500)
    rng = np.random.default_rng(8)
    centers = collect_rows(
        build_grid_cells(either_spark, grid).select(
            "x", "y", "center_lat", "center_lon"
        )
    )
    cells = [
        (x, y, *coords, -float(round(math.hypot(x - 15, y - 15))))
        for x, y, *coords in centers
    ]
    boxes = rng.uniform([36.98, -122.02] * 2, [37.14, -121.83] * 2, (60, 4)).tolist()
    viewports = [(*box, int(rng.integers(-1, 30))) for box in boxes]
    viewports += [(-1e300, -1e300, 1e300, 1e300, q) for q in (2, 2, 2, 7, 999_999_999)]
    viewports += [
        (*cells[0][2:4], *cells[2 * grid.shape[1] + 2][2:4], 9),
        (0.0, 0.0, 1.0, 1.0, 5),
    ]

    ranked = sorted(cells, key=lambda cell: (-cell[4], cell[0], cell[1]))
    expected = []
    for viewport_id, (south, west, north, east, q) in enumerate(viewports):
        candidates = [
            cell for cell in ranked if south < cell[2] < north and west < cell[3] < east
        ]
        selected = enumerate(walk(candidates, q, spacing), 1)
        expected += [
            (viewport_id, pick, len(candidates), *cell[:2]) for pick, cell in selected
        ]

    actual = select_sites(
        create_local_df(
            either_spark,
            [(i, *viewport) for i, viewport in enumerate(viewports)],
            VIEW_SCHEMA,
        ),
        create_local_df(either_spark, cells, CELL_SCHEMA),
        SpacingConstraint(spacing, grid.cells_within(spacing)),
    )
    assert (
        sorted(collect_rows(actual.select("id", "pick", "n_candidates", "x", "y")))
        == expected
    )


@pytest.mark.parametrize("degrees", [0.0, 0.011])
def test_viewports_exceeding_task_cell_limit_match_serial_selection(spark, degrees):
    grid = Grid(Box(37.0, 37.15, -122.0, -121.8), 500)
    rng = np.random.default_rng(2)
    centers = collect_rows(
        build_grid_cells(spark, grid).select("x", "y", "center_lat", "center_lon")
    )
    cells = [
        (x, y, *coords, round(x / 9 + rng.random(), 1)) for x, y, *coords in centers
    ]
    viewports = [(q, -90.0, -180.0, 90.0, 180.0, q) for q in (3, 60, 400, 10**6)]
    input_dfs = create_local_df(spark, viewports, VIEW_SCHEMA), create_local_df(
        spark, cells, CELL_SCHEMA
    )
    spacing = SpacingConstraint(degrees, grid.cells_within(degrees))
    ranked = sorted(cells, key=lambda cell: (-cell[4], cell[0], cell[1]))
    lat, lon = np.array(ranked)[:, 2:4].T
    expected = [
        (q, pick, *ranked[index][:2], degrees / 2**halvings if q < len(cells) else None)
        for *_, q in viewports
        for pick, (index, halvings) in enumerate(
            spacing.walk(lat, lon, q).T.tolist(), 1
        )
    ]
    actual = select_sites(*input_dfs, spacing, task_cells=len(cells) // 3)
    assert (
        sorted(collect_rows(actual.select("id", "pick", "x", "y", "spacing")))
        == expected
    )
    assert {row[-1] for row in expected} == {None, degrees, degrees / 2}


def test_recommended_sites_match_brute_force_for_every_request(
    spark, tiny_dir, tiny_sql
):
    candidates = tiny_sql.query(
        "SELECT * FROM ranked_candidates ORDER BY request_id, place"
    )
    cells_by_request = defaultdict(list)
    for row in candidates.to_pylist():
        cells_by_request[row["request_id"], row["q"]].append(
            (row["x"], row["y"], row["lat"], row["lon"])
        )
    expected = [
        (request_id, pick, *cell[:2])
        for (request_id, q), ranked in cells_by_request.items()
        for pick, cell in enumerate(walk(ranked, q, 0.02), 1)
    ]
    actual = jobs.recommend_sites(spark, tiny_dir).select(
        "request_id", "pick", "x", "y"
    )
    assert expected and sorted(collect_rows(actual)) == expected


def test_rescored_sites_match_full_recomputation(spark, tiny_dir, tiny_sql):
    summary = tiny_sql.query(
        "SELECT x, y, lat, lon, preds, n_neighbors FROM weekly_cell_summary"
    )
    cells = [tuple(row.values()) for row in summary.to_pylist()]
    actual = jobs.recommend_sites_rescored(spark, tiny_dir).select(
        "pick", "x", "y", "score"
    )
    assert collect_rows(actual) == brute_force_select_sites(cells, STUDY_REGION.box, 5)


def test_rescoring_spreads_sites_and_stops_when_candidates_are_exhausted(spark):
    cells = [(x, 0, 0.5, x / 100 + 0.1, 7.0, 0.0) for x in (0, 1, 20, 95)]
    schema = "x int, y int, lat double, lon double, preds double, n_neighbors double"
    box = Box(0, 1, 0, 1)
    sites_df = select_sites_greedily(
        with_coverage(create_local_df(spark, cells, schema)), box, 5
    )
    actual = collect_rows(sites_df.select("pick", "x", "y", "score"))
    assert actual == brute_force_select_sites(cells, box, 5) and [
        x for _, x, *_ in actual
    ] == [0, 20, 1]
