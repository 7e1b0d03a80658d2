"""Tests of jobs against hand-computed results for a small synthetic sensor network."""

import json
import math
from datetime import date
from inspect import signature

import pytest

from sensorgrid import Box, Region, jobs
from sensorgrid.sources.schemas import RAW_SCHEMAS
from tests.support import append_raw_file, prefetch_job_results, utc

# A 3x2 grid of 500 m cells (0.00449 degrees at the equator).
REGION = Region(Box(0, 0.008, 0, 0.013), weather_box=Box(-1, 1, -1, 1), zone="UTC")
CELL_SIZE_DEGREES = math.degrees(500 / 6378137)
NOON = utc("2020-11-01 12:00")
DAY = NOON.date()


def rows(columns, *values, **constants):
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in values]


def make_feed_body(value):
    return json.dumps(
        {"feeds": [{"created_at": "2020-11-01T12:00:00Z", "field4": value}]}
    )


def wind(station, minute, length, body):
    return f"{station}KAAA AAA2020110104{minute}{length}11/01/20 04:00:00 5-MIN KAAA 011200Z {body}"


def make_station_line(wban, lat, end_date):
    return (
        f"708604 {wban} PLACE {wban}  {lat:+.3f} +000.001 +0001.0 20060101 {end_date}"
    )


TABLES = {
    "sensor_snapshots": rows(
        "record_id sensor_id parent_id sensor_name lat lon device_loc_typ high_reading_flag",
        (1, 1, None, "one", 0.001, 0.001, "outside", 0),
        (2, 1, None, "renamed", 0.001, 0.001, "outside", 1),
        (3, 2, 1, "its twin", 0.001, 0.001, None, None),
        (4, 3, None, "new", 0.007, 0.001, "outside", 0),
        (5, 4, None, "far", 50.0, 9.0, "inside", 0),
        file_name="202011011205.parquet",
        last_seen=int(NOON.timestamp()),
    ),
    "feed_payloads": rows(
        "fetch_id sensor_id body",
        *(
            (1, 1, make_feed_body("5")),
            (2, 3, make_feed_body("6")),
            (3, 9, make_feed_body("7")),
        ),
        channel="secondary",
        http_status=200,
    ),
    "sensor_readings": rows(
        "entry_id sensor_id created_at lat lon device_loc_typ um2_5",
        (1, 1, NOON, 0.001, 0.001, "outside", math.e),
    ),
    "addresses": rows(
        "address_id lat lon country state county city zipcode",
        (1, 0.001, 0.001, "XA", "North", "Shire", "Ash", "00010"),
        (2, 0.001, 0.001, "XA", "North", "Shire", "Later", "00020"),
        (3, 50.0, 9.0, "XB", "", None, "Birch", "00020"),
    ),
    "zip_areas": rows(
        "zipcode lat lon country state county city msa pmsa metro_name",
        ("00010", 0.0, 0.0, "XA", "North", None, "Ash", None, "0070", "Greater Ash"),
        ("00020", 0.1, 0.0, "XB", "South", None, "Birch", " ", None, None),
    ),
    "emitters": rows(
        "emitter_id facility_name street city lat lon pm",
        (1, "Mill", "Mill Lane", "Ash", 0.002, 0.002, 0.01),
        (2, "Elsewhere", None, None, 5.0, 5.0, 9.0),
    ),
    "monitor_records": rows(
        "record_id site_name pollutant utc",
        *((1, "Old Town", "PM2.5", NOON), (2, "old-town", "PM2.5", NOON)),
        *(
            (3, "Old Town", "OZONE", NOON),
            (4, "Port", "NO2", NOON),
            (5, "Port", "CO", None),
        ),
        lat=0.0,
        lon=0.0,
    ),
    "weather_lines": rows(
        "line_id file_name raw_line",
        (1, "a", wind("11111", "00", "079", "17012G21KT 140V210 10SM $")),
        (2, "a", wind("11111", "05", "060", "10SM")),
        (3, "a", "garbled"),
        (4, "b", wind("22222", "00", "070", "VRB03KT")),
        (5, "b", wind("44444", "00", "070", "09005KT")),
    ),
    "station_lines": rows(
        "line_id raw_line",
        *(
            (1, make_station_line("11111", 0.008, "20201102")),
            (2, make_station_line("11111", 0.002, "20190101")),
        ),
        *(
            (3, make_station_line("22222", 2, "20201102")),
            (4, make_station_line("33333", 0.001, "20181231")),
        ),
    ),
    "map_requests": rows(
        "request_id requested_at",
        (1, utc("2020-10-31 12:00")),
        (2, utc("2020-11-03 12:00")),
    ),
}

EXPECTED = {
    "enrich_readings": [
        (1, NOON, DAY, 5.0, None, None, "one", None, "outside", 0.001, 0.001)
        + (True, None, None, "Ash", "Shire", "00010"),
        (3, NOON, DAY, 6.0, None, None, "new", None, "outside", 0.007, 0.001, False)
        + (None,) * 5,
        (9, NOON, DAY, 7.0) + (None,) * 13,
    ],
    "refresh_addresses": [
        (0.001, 0.001, "XA", "North", "Shire", "Ash", "00010", False),
        (0.007, 0.001, "XA", "North", "", "Ash", "00010", True),
        (50.0, 9.0, "XB", "", None, "Birch", "00020", False),
    ],
    "active_stations": [("11111", "PLACE 11111", 0.008, 0.001, date(2020, 11, 2))],
    "sensors_per_metro": [(0, "No MSA region", 1, 2), (70, "Greater Ash", 2, 1)],
    "top_places": [
        ("city", "XA", "", 1, "Ash", 2),
        ("city", "XB", "", 1, "Birch", 1),
        ("country", "", "", 1, "XA", 2),
        ("country", "", "", 2, "XB", 1),
        ("state", "XA", "", 1, "North", 2),
        ("state_city", "XA", "North", 1, "Ash", 2),
    ],
    "pollutants_per_site": [("old_town", "OZONE,PM2.5", 2, 2), ("port", "NO2", 1, 1)],
    "weather_file_report": [
        ("a", 3, 1, 1, 1, 1, 1, 2, 60, 79),
        ("b", 2, 0, 0, 1, 0, 0, 1, 70, 70),
    ],
    "sensors_by_location_type": [
        ("inside", 1, 0, 1),
        ("outside", 2, 0, 2),
        (None, 1, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("network")
    for name in RAW_SCHEMAS:
        append_raw_file(data_dir, name, TABLES.get(name, []))
    return str(data_dir)


@pytest.fixture(scope="module")
def answers(request, spark, network_dir):
    def run_job(job):
        accepts_region = "region" in signature(getattr(jobs, job)).parameters
        options = {"region": REGION} if accepts_region else {}
        return getattr(jobs, job)(spark, network_dir, **options).toArrow()

    yield from prefetch_job_results(request, run_job)


def sorted_rows(table, *columns):
    records = table.select(columns or table.column_names).to_pylist()
    return sorted((tuple(row.values()) for row in records), key=str)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_rows(answers, job):
    assert sorted_rows(answers[job].result()) == EXPECTED[job]


@pytest.mark.parametrize("job", ["reports_per_station"])
def test_station_status_reports_usage_or_exclusion_reason(answers, job):
    assert sorted_rows(
        answers[job].result(), "wban_number", "n_reports", "last_ts", "status"
    ) == [
        ("11111", 2, utc("2020-11-01 12:05"), "used"),
        ("22222", 1, NOON, "outside region"),
        ("44444", 1, NOON, "not in catalogue"),
    ]


@pytest.mark.parametrize("job", ["map_layers"])
def test_map_layers_filter_to_bounding_box_and_log_scale_readings(answers, job):
    assert sorted_rows(
        answers[job].result(), "layer", "marker_id", "name", "street", "weight"
    ) == [
        ("emitter", "1", "Mill", "Mill Lane", 0.01),
        *(
            ("heat", f"{x}_{y}", None, None, pytest.approx(1))
            for x in range(3)
            for y in range(2)
        ),
        *(
            ("sensor", *row, None, None)
            for row in (("1", "one"), ("2", "its twin"), ("3", "new"))
        ),
    ]


@pytest.mark.parametrize("job", ["coverage_gaps"])
def test_largest_coverage_gap_is_corner_farthest_from_sensors(answers, job):
    gaps = sorted_rows(answers[job].result())
    cells_and_sensors = [
        (2, 0, 1),
        (2, 1, 3),
        (1, 0, 1),
        (1, 1, 3),
        (0, 0, 1),
        (0, 1, 3),
    ]
    assert [gap[1:4] for gap in gaps] == cells_and_sensors
    lat_offset = CELL_SIZE_DEGREES / 2 - 0.001
    lon_offset = 2.5 * CELL_SIZE_DEGREES - 0.001
    distance_km = math.hypot(lat_offset * 110.574, lon_offset * 111.319)
    assert gaps[0][4:] == pytest.approx((distance_km, lat_offset, lon_offset), rel=1e-4)


def test_reports_dates_before_first_registry_snapshot(spark, network_dir, reported):
    registry = jobs.latest_registry(spark, network_dir, region=REGION).toArrow()
    assert reported("days without a registry") == {"dates": ["2020-10-31"]}
    expected = [(date(2020, 11, 3), sensor_id, DAY) for sensor_id in (1, 2, 3)]
    assert sorted_rows(registry, "as_of", "sensor_id", "registry_date") == expected
