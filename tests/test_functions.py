"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from sensorgrid import Box, Dates, Grid
from sensorgrid.functions import arrays, clock, geo, numbers, text, wind
from sensorgrid.runtime import create_local_df
from tests.support import collect_rows, utc

ZONE = "America/Los_Angeles"


def assert_expression_cases(spark, schema, expression, cases):
    """Check `expression` against `cases`, which maps input rows of `schema` to expected values."""
    rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
    actual = [
        value
        for (value,) in collect_rows(
            create_local_df(spark, rows, schema).select(expression)
        )
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        " 4.5 ": 4.5,
        "-3": -3.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1e3": 1000.0,
        "\t2\n": 2.0,
    }
    invalid = [None, "", " ", "nan", "inf", "-Infinity", "1e999"]
    invalid += ["ovf", "1d", "2f", "0x1p3", "1,5", "٣"]
    assert_expression_cases(
        spark, "v string", numbers.parse_number("v"), valid | dict.fromkeys(invalid)
    )


def test_parse_digits_accepts_up_to_nine_digits(spark):
    invalid = dict.fromkeys(["94110-1", "-1", "1.0", "1234567890", "12\n", "", None])
    assert_expression_cases(
        spark,
        "v string",
        numbers.parse_digits("v"),
        {"00476": 476, " 12 ": 12} | invalid,
    )


def test_nullifies_missing_codes_and_keeps_other_negatives(spark):
    cases = {-999.0: None, math.inf: None, math.nan: None, -1.5: -1.5}
    assert_expression_cases(
        spark, "v double", numbers.nullify_missing_codes("v", [-999]), cases
    )


def test_names_are_normalised_without_trimming(spark):
    cases = {
        "Old - Mill": "old_mill",
        "CAÑADA  ROAD": "cañada_road",
        " a-": "_a_",
        None: None,
    }
    assert_expression_cases(spark, "v string", text.normalize_name("v"), cases)


def test_surrogate_keys_do_not_collide_on_nulls_or_delimiters(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a,b", "c"), ("a", "b,c")]
    pairs += [(None, None), ("null", None)]
    df = create_local_df(spark, pairs * 2, "a string, b string")
    keys = collect_rows(df.select(text.surrogate_key("a", "b")))
    assert len(set(keys)) == len(pairs) and (None,) not in keys


def test_composite_id_round_trips(spark):
    composite_id = text.composite_id("a", "b")
    assert_expression_cases(
        spark,
        "a bigint, b int",
        text.split_composite_id(composite_id),
        {(2620321, -4): [2620321, -4]},
    )


def test_parse_json_converts_python_literals_only_outside_strings(spark):
    parsed = text.parse_json("v", "array<string>", python_literals=True)
    cases = {
        "['None', None, True, 'a None b']": ["None", None, "true", "a None b"],
        "[1": None,
    }
    assert_expression_cases(spark, "v string", parsed, cases)


@pytest.mark.parametrize(
    ("form", "written"),
    [
        ("packed", "201910060215"),
        ("slashed", "2019/10/06T02:15"),
        ("iso", "2019-10-06T02:15:00Z"),
    ],
)
def test_time_formats_round_trip_in_session_timezone_dst_gap(
    either_spark, form, written
):
    instant = utc("2019-10-06 09:15")
    assert_expression_cases(
        either_spark, "v string", clock.parse_time("v", form, ZONE), {written: instant}
    )
    assert_expression_cases(
        either_spark,
        "v timestamp",
        clock.format_time("v", form, ZONE),
        {instant: written},
    )


def test_invalid_timestamps_are_null(spark):
    invalid = [
        "201902300000",
        "201910062400",
        "20191006021",
        "201910060215\n",
        "",
        None,
    ]
    assert_expression_cases(
        spark, "v string", clock.parse_time("v", "packed"), dict.fromkeys(invalid)
    )
    assert_expression_cases(
        spark, "v bigint", clock.from_epoch("v"), {0: utc("1970-01-01"), 2**62: None}
    )


def test_dst_overlap_has_same_local_time_but_distinct_slots(either_spark):
    first = utc("2019-11-03 08:30")
    second = utc("2019-11-03 09:30")
    local_times = dict.fromkeys([first, second], datetime(2019, 11, 3, 1, 30))
    assert_expression_cases(
        either_spark, "v timestamp", clock.to_local("v", ZONE), local_times
    )
    assert_expression_cases(
        either_spark,
        "v timestamp",
        clock.to_numeric_time("v", ZONE),
        {second: 201911030130},
    )
    assert_expression_cases(
        either_spark,
        "v timestamp",
        clock.slot_number("v"),
        {first: 2621283, second: 2621289},
    )


def test_pre_epoch_timestamps_round_down(either_spark):
    pre_epoch = utc("1969-12-31 23:59:59.5")
    assert_expression_cases(
        either_spark,
        "v timestamp",
        clock.floor_time("v", 10),
        {pre_epoch: utc("1969-12-31 23:50")},
    )
    assert_expression_cases(
        either_spark,
        "v timestamp",
        clock.local_date("v", "UTC"),
        {pre_epoch: date(1969, 12, 31)},
    )


def test_calendar_categories(spark):
    day_parts = {0: "night", 5: "night", 6: "morning", 17: "afternoon", 23: "evening"}
    assert_expression_cases(
        spark,
        "v int",
        clock.time_of_day("v"),
        day_parts | dict.fromkeys([24, -1, None], "other"),
    )
    day_types = {2: "Weekend", 3: "Weekend", 4: "Weekday"}
    assert_expression_cases(
        spark,
        "v date",
        clock.day_type("v"),
        {date(2019, 11, day): label for day, label in day_types.items()},
    )


def test_wind_vectors(spark):
    cases = {
        ("090", 10.0): [0, 10],
        ("180", 4.0): [-4, 0],
        ("VRB", 5.0): [0, 0],
        (None, 5.0): [5, 0],
        ("///", 5.0): [5, 0],
        ("270", None): [0, 0],
    }
    assert_expression_cases(
        spark, "d string, s double", array(*wind.wind_vector("d", "s").values()), cases
    )


def test_compass_sector_bounds_are_inclusive(spark):
    labels = {
        "015": "North",
        "016": "ERROR",
        "345": "ERROR",
        "346": "North",
        "076": "East",
    }
    labels |= {"195": "South", "285": "West", "VRB": "Missing", None: "Missing"}
    cases = {(direction, 3.0): label for direction, label in labels.items()}
    cases |= {("000", 0.0): "No wind", ("VRB", 0.0): "Missing"}
    assert_expression_cases(
        spark, "d string, s double", wind.wind_compass("d", "s"), cases
    )


def test_range_midpoint_wraps_around_north_only_when_circular(spark):
    assert_expression_cases(
        spark, "v string", wind.range_midpoint("v"), {"140V211": 175, "340V040": 190}
    )
    assert_expression_cases(
        spark, "v string", wind.range_midpoint("v", circular=True), {"340V040": 10}
    )


def test_one_hot_encoding(spark):
    assert_expression_cases(
        spark, "v int", arrays.one_hot("v", 3), {0: [1, 0, 0], 2: [0, 0, 1], None: None}
    )


def test_distances_match_known_values_in_spark_and_numpy(spark):
    pairs = [
        (0.0, 0.0, 90.0, 0.0),
        (0.0, 179.5, 0.0, -179.5),
        (37.5, -122.0, 37.5, -122.0),
    ]
    expected = pytest.approx([10001.966, 111.3195, 0], rel=2e-6)
    df = create_local_df(spark, pairs, "a double, b double, c double, d double")
    assert [
        km for (km,) in collect_rows(df.select(geo.distance_km(*map(col, "abcd"))))
    ] == expected
    assert geo.distance_km(*np.array(pairs).T, np).tolist() == expected


def test_distance_stays_within_bounds_assumed_by_spatial_search():
    rng = np.random.default_rng(1)
    lat = rng.uniform(-90, 90, (2, 20_000))
    lon = rng.uniform(-180, 180, (2, 20_000))
    vectors_a, vectors_b = (
        np.array(geo.unit_vector(lat[i], lon[i], np)) for i in (0, 1)
    )
    arc_km = (
        2
        * np.arcsin(np.linalg.norm(vectors_a - vectors_b, axis=0) / 2)
        * geo.EQUATOR_RADIUS_KM
    )
    ratio = geo.distance_km(lat[0], lon[0], lat[1], lon[1], np) / arc_km
    assert 1 - geo.FLATTENING - 1e-9 <= ratio.min() and ratio.max() <= 1 + 1e-9


def test_dst_end_date_spans_25_hours():
    day = date(2020, 11, 1)
    assert Dates(day, day).instants(ZONE) == (
        utc("2020-11-01 07:00"),
        utc("2020-11-02 08:00"),
    )
    full_months = Dates(date(2020, 1, 9), date(2020, 2, 3)).whole_months()
    assert full_months == Dates(date(2020, 1, 1), date(2020, 2, 29))


def test_rejects_invalid_date_range_box_and_cell_size():
    with pytest.raises(ValueError, match="after the last date"):
        Dates(date(2020, 1, 2), date(2020, 1, 1))
    with pytest.raises(ValueError, match="empty"):
        Box(2, 1, 0, 1)
    with pytest.raises(ValueError, match="positive"):
        Grid(Box(0, 1, 0, 1), 0)
