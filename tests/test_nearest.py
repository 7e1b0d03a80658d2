"""Test the nearest-neighbour join against a brute-force search."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.functions.geo import degree_distance, distance_km
from sensorgrid.operators.nearest import DEGREES, KILOMETRES, Neighbors, batch, blocks
from sensorgrid.runtime import create_local_df
from tests.support import collect_rows

METRICS = {"km": (KILOMETRES, distance_km), "degrees": (DEGREES, degree_distance)}
SCHEMA = "id bigint, lat double, lon double"


def brute_force_nearest(point, targets, k, distance_fn):
    if not targets:
        return []
    ids, lat, lon = (np.array(values) for values in zip(*targets, strict=True))
    distances = distance_fn(
        np.full(len(ids), point[0]), np.full(len(ids), point[1]), lat, lon, np
    )
    return ids[np.lexsort((ids, distances))][:k].tolist()


def generate_edge_case_points(n, seed):
    """Generate (id, lat, lon) points, a third of them with identical coordinates.

    The rest are split evenly between a dense cluster, the antimeridian, the North Pole
    region and random locations worldwide.
    """
    rng = np.random.default_rng(seed)
    group_size = n // 6
    coords = np.concatenate(
        [
            np.tile([37.8, -122.3], (2 * group_size, 1)),
            rng.normal([37.8, -122.3], 0.01, (group_size, 2)).round(3),
            np.column_stack(
                [
                    rng.uniform(-3, 3, group_size),
                    rng.choice([-179.9, 179.8], group_size),
                ]
            ),
            rng.uniform([89, -180], [90, 180], (group_size, 2)),
            rng.uniform([-90, -180], [90, 180], (group_size, 2)),
        ]
    )
    ids = rng.permutation(len(coords)).tolist()
    return [
        (point_id, *coord) for point_id, coord in zip(ids, coords.tolist(), strict=True)
    ]


positions = st.tuples(
    st.sampled_from([-90.0, 0.0, 1.0, 90.0]) | st.floats(-90, 90),
    st.sampled_from([-180.0, 0.0, 1.0, 180.0]) | st.floats(-180, 180),
)


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    points=st.lists(positions, min_size=1, max_size=25),
    places=st.lists(positions, max_size=25),
    k=st.integers(1, 6),
    name=st.sampled_from(list(METRICS)),
)
def test_target_index_pruning_matches_brute_force(points, places, k, name):
    metric, distance_fn = METRICS[name]
    targets = [(-i, *coord) for i, coord in enumerate(places)]
    lat, lon = np.array(places).reshape(-1, 2).T
    table = pa.table({"lat": lat, "lon": lon, "id": -np.arange(len(places))})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batch, "_PAIRS_AT_ONCE", 1)
        actual, _ = batch.TargetIndex(table, 2, metric).nearest_to(
            np.array(points).T, k
        )
    ids = [
        [neighbor["id"] for neighbor in neighbors] for neighbors in actual.to_pylist()
    ]
    assert ids == [
        brute_force_nearest(point, targets, k, distance_fn) for point in points
    ]


def assert_matches_brute_force(spark, metric_name, k):
    metric, distance_fn = METRICS[metric_name]
    points = generate_edge_case_points(300, seed=1)
    targets = generate_edge_case_points(900, seed=2)
    invalid_points = [(-1, None, 1.0), (-2, math.nan, 1.0), (-3, 91.0, 0.0)]
    search = Neighbors(
        create_local_df(spark, targets + invalid_points, SCHEMA),
        ["id"],
        k,
        metric=metric,
    )
    actual_df = search.listed(
        create_local_df(spark, points + invalid_points, SCHEMA), "near"
    )
    expected = [
        (point_id, brute_force_nearest(coord, targets, k, distance_fn))
        for point_id, *coord in points
    ]
    expected += [(point_id, []) for point_id, *_ in invalid_points]
    assert sorted(
        collect_rows(actual_df.select("id", actual_df["near.id"].alias("ids")))
    ) == sorted(expected)


@pytest.mark.parametrize(("name", "k"), [("km", 1), ("km", 40), ("degrees", 5)])
def test_join_matches_brute_force(either_spark, name, k):
    assert_matches_brute_force(either_spark, name, k)


def test_splitting_skewed_blocks_preserves_result(shuffling_spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MOST_BLOCKS", 3)
    monkeypatch.setattr(blocks, "TARGETS_PER_TASK", 20)
    monkeypatch.setattr(blocks, "NEIGHBORS_PER_TASK", 60)
    assert_matches_brute_force(shuffling_spark, "km", 4)


def test_join_matches_only_targets_in_same_group(either_spark):
    mon, tue, wed = (date(2020, 11, day) for day in (2, 3, 4))
    stations = [("b", mon, 1.0, 1.0), ("a", mon, 1.0, 1.0), ("c", tue, -1.0, -179.0)]
    point_schema = "day date, lat double, lon double"
    targets_df = create_local_df(
        either_spark, stations, f"station string, {point_schema}"
    )
    query_rows = [(day, 1.0, 1.0) for day in (mon, tue, wed, None)]
    points_df = create_local_df(either_spark, query_rows, point_schema)
    actual_df = (
        Neighbors(targets_df, ["station"], by="day")
        .nearest(points_df)
        .select("day", "station")
    )
    assert dict(collect_rows(actual_df)) == {mon: "a", tue: "c", wed: None, None: None}


@pytest.mark.parametrize("may_broadcast", [True, False])
@pytest.mark.parametrize("targets", [[], [(7, 0.0, 0.0)]])
def test_returns_all_targets_when_fewer_than_k(spark, targets, may_broadcast):
    search = Neighbors(
        create_local_df(spark, targets, SCHEMA), ["id"], 3, may_broadcast=may_broadcast
    )
    actual_df = search.listed(create_local_df(spark, [(1, 5.0, 5.0)], SCHEMA), "near")
    assert collect_rows(actual_df.select("near.id")) == [
        ([target_id for target_id, *_ in targets],)
    ]
