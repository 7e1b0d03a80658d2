"""Training table lookups run once per location, before joins widen the rows."""

from pyspark.sql.functions import lit

from sensorgrid.operators.nearest import KILOMETRES
from sensorgrid.operators.rasters import Rasters
from sensorgrid.plans.facts.stations import Network, Stations
from sensorgrid.plans.features.training import LABEL, TERRAIN_FEATURES, with_features
from sensorgrid.runtime import create_local_df
from tests.support import assert_tables_equal, get_physical_plan, collect_rows, utc

NOON = utc("2020-01-01 20:00")
NEXT_NOON = utc("2020-01-02 20:00")
LOCATION_SCHEMA = "ts timestamp, local_date date, lat double, lon double"
TILE_SCHEMA = """
    raster string, band int, west double, north double, pixel_w double, pixel_h double,
    row_off int, col_off int, height int, width int, pixels array<int>"""


def test_match_by_place_equals_per_row_match_without_python_udf(either_spark):
    def make_network(key_col, value_col):
        rows = [
            ("near", 1, NOON, 1.0),
            ("far", 2, NOON, 5.0),
            ("far", 3, NEXT_NOON, 5.0),
        ]
        rows = [(name, value, ts, ts.date(), lat, 1.0) for name, value, ts, lat in rows]
        reports_df = create_local_df(
            either_spark, rows, f"{key_col} string, {value_col} int, {LOCATION_SCHEMA}"
        )
        return Network.of(reports_df, key_col, [value_col], KILOMETRES, per_day=True)

    stations = Stations(
        make_network("wban_number", "speed"), make_network("site", "level")
    )
    rows = [
        (ts, ts.date(), lat, 1.0)
        for ts in (NOON, NEXT_NOON)
        for lat in (1.5, 1.5, 4.0, None)
    ]
    readings_df = create_local_df(either_spark, rows, LOCATION_SCHEMA)
    expected_df = stations.match(readings_df)
    result_df = stations.match_by_place(readings_df)
    assert "Python" not in get_physical_plan(result_df)
    assert_tables_equal(result_df.select(*expected_df.columns), expected_df)


def test_terrain_lookup_runs_before_neighbor_join(spark):
    tiles = [
        (name, 1, 0.0, 2.0, 1.0, 1.0, 0, 0, 1, 2, [7, 8]) for name in TERRAIN_FEATURES
    ]
    terrain = Rasters.of(create_local_df(spark, tiles, TILE_SCHEMA), TERRAIN_FEATURES)
    rows = [(NOON, NOON.date(), 1.5, x + 0.5, x, 0, 10.0 + x) for x in (0, 1)]
    extract_df = create_local_df(
        spark, rows, f"{LOCATION_SCHEMA}, x int, y int, {LABEL} double"
    )
    result_df = with_features(extract_df.withColumn("monitor_pm25", lit(1.0)), terrain)
    last_join = next(
        line for line in get_physical_plan(result_df).splitlines() if "Join" in line
    )
    assert " x#" in last_join
    selected_df = result_df.select("x", "ndvi", "neighbor_7", "neighbor_17")
    assert sorted(collect_rows(selected_df)) == [(0, 7, 0, 11), (1, 8, 10, 0)]
