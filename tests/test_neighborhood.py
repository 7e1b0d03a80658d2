"""Tests for neighbour vectors and the coverage kernel."""

from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from sensorgrid.operators import neighborhood as around
from sensorgrid.runtime import create_local_df
from tests.support import collect_rows, utc

SCHEMA = "ts timestamp, x int, y int, v double"
NOON = utc("2019-11-01 12:00")
LATER = utc("2019-11-01 12:10")


def test_neighbor_columns_are_in_x_major_order(spark):
    totals_df = around.aggregate_by_cell(
        create_local_df(spark, [(NOON, 11, 8, 7.0)], SCHEMA), "v"
    )
    vectors_df = around.compute_neighbor_means(totals_df)
    assert vectors_df.count() == 25
    (neighbor_means,) = collect_rows(
        vectors_df.where("x = 10 AND y = 10").select(around.NEIGHBOR_COLUMNS)
    )
    assert neighbor_means == (0,) * 15 + (7,) + (0,) * 9


def test_reading_is_excluded_from_own_cell_mean(either_spark):
    rows = [
        (NOON, 5, 5, 10.0),
        (NOON, 5, 5, 20.0),
        (NOON, 5, 5, 60.0),
        (LATER, 5, 5, 1.0),
    ]
    actual_df = around.with_leave_one_out_means(
        create_local_df(either_spark, rows, SCHEMA), "v"
    )
    assert dict(collect_rows(actual_df.select("v", "neighbor_12"))) == {
        10: 40,
        20: 35,
        60: 15,
        1: 0,
    }


def test_vectors_match_direct_lookup_across_block_boundaries(spark):
    rng = np.random.default_rng(5)
    cells = rng.choice([-1, 0, 1, 30, 31, 32, 33, 63, 64], (400, 2)).tolist()
    rows = [((NOON, LATER)[n % 2], x, y, float(n)) for n, (x, y) in enumerate(cells)]
    cell_values = defaultdict(list)
    for ts, x, y, value in rows:
        cell_values[ts, x, y].append(value)
    actual = collect_rows(
        around.with_leave_one_out_means(create_local_df(spark, rows, SCHEMA), "v")
    )
    assert len(actual) == len(rows)
    for ts, x, y, own_value, *neighbor_means in actual:
        neighbor_values = [
            set(cell_values[ts, x + dx, y + dy]) - {own_value}
            for dx, dy in around.offsets(2)
        ]
        assert neighbor_means == pytest.approx(
            [fmean(cell or [0]) for cell in neighbor_values]
        )


def test_ring_means_exclude_own_cell_and_future_readings(spark):
    readings_df = create_local_df(spark, [(LATER, 5, 5, 0.0)], SCHEMA)
    rows = [(NOON, 5, 6, 3.0), (LATER, 3, 3, 4.0), (LATER, 5, 5, 9.0)]
    sources_df = create_local_df(
        spark, [*rows, (utc("2019-11-01 12:20"), 4, 4, 9.0)], SCHEMA
    )
    rings_df = around.with_lagged_ring_means(
        readings_df, sources_df, "v", [0, 1, 2]
    ).select("lag_steps", *around.RING_COLUMNS)
    nonzero_by_lag = {
        lag: {n: v for n, v in enumerate(ring) if v}
        for lag, *ring in collect_rows(rings_df)
    }
    assert nonzero_by_lag == {0: {0: 4}, 1: {12: 3}, 2: {}}
    with pytest.raises(ValueError, match="look ahead"):
        around.with_lagged_ring_means(readings_df, sources_df, "v", [-1])


def test_kernel_decays_with_distance_and_is_zero_beyond_radius(spark):
    weights = {(30, 30): 1, (31, 30): 0.5, (33, 34): 1 / 6, (36, 30): 0}
    rows = [(x, y, float(weight == 1)) for (x, y), weight in weights.items()]
    sums_df = around.convolve(
        create_local_df(spark, rows, "x int, y int, v double"), "v", 5, "sum"
    )
    assert {(x, y): total for x, y, _, total in collect_rows(sums_df)} == pytest.approx(
        weights
    )
