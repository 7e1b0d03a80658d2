"""Tests for interpolation, date spines and the three temporal joins to stations or sensors."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, to_date

from sensorgrid.operators.keyed import join_first_match
from sensorgrid.operators.nearest import KILOMETRES
from sensorgrid.operators.temporal import hour_spine, latest_date_as_of, month_spine
from sensorgrid.plans.facts.archive import as_of
from sensorgrid.plans.facts.live import curate_facts
from sensorgrid.plans.facts.stations import Network
from sensorgrid.plans.ingest.monitors import monitor_steps
from sensorgrid.plans.reports.network import diff_consecutive_polls
from sensorgrid.runtime import create_local_df
from tests.support import collect_multiset, make_raw_table, collect_rows, utc

ZONE = "America/Los_Angeles"


def interpolate_sites(spark, sites, **options):
    """Upsample each site's hourly values to ten minutes on 2019-10-28 (local midnight is 07:00 UTC)."""
    readings = [
        (site, hour, v) for site, values in sites.items() for hour, v in values.items()
    ]
    records = [
        {
            "record_id": record_id,
            "site_name": site,
            "pollutant": "PM2.5",
            "lat": 1.0,
            "lon": 1.0,
        }
        | {"utc": utc(f"2019-10-28 {hour:02}:00"), "concentration": value}
        for record_id, (site, hour, value) in enumerate(readings)
    ]
    records = spark.createDataFrame(make_raw_table("monitor_records", records))
    interpolated_df = monitor_steps(records, ZONE, **options)
    rows = collect_rows(interpolated_df.orderBy("ts").select("site", "monitor_pm25"))
    return {site: [value for name, value in rows if name == site] for site in sites}


def test_monitor_values_are_interpolated_per_site_and_day(spark):
    actual = interpolate_sites(
        spark,
        {
            "plain": {10: 10, 11: 16},
            "gap": {10: 0, 13: 18},
            "missing": {10: 0, 11: -999, 12: 12},
            "ends": {10: None, 11: 5, 12: None},
            "midnight": {6: 0, 7: 6},
            "unknown_midnight": {6: 3, 7: None, 8: 9},
        },
    )
    assert actual == {
        "plain": [10, 11, 12, 13, 14, 15, 16],
        "gap": [0, 1, 2, 3, 4, 5, 18],
        "missing": list(range(13)),
        "ends": [None] * 6 + [5] * 7,
        "midnight": [0, 1, 2, 3, 4, 5, 6],
        "unknown_midnight": [3] * 6 + [None] * 6 + [9],
    }


def test_interpolation_skips_gaps_longer_than_max_gap(spark):
    actual = interpolate_sites(
        spark, {"a": {10: 0, 11: 6, 14: 9}}, max_gap=timedelta(hours=2)
    )
    assert actual == {"a": [0, 1, 2, 3, 4, 5, 6, *[None] * 5, 9]}


@pytest.fixture
def reports(spark):
    """Station reports with no row for the near station at 12:10 and none on the next local day."""
    rows = [
        ("near", "12:00", 0.1, 1),
        ("far", "12:00", 0.9, 2),
        ("far", "12:10", 0.9, 3),
    ]
    rows += [("far", "12:21", 0.9, 4)]
    rows = [
        (name, utc(f"2019-10-28 {time}"), lat, 0.0, v) for name, time, lat, v in rows
    ]
    return create_local_df(
        spark, rows, "station string, ts timestamp, lat double, lon double, v int"
    )


def create_probe_df(spark, *times):
    return create_local_df(
        spark,
        [(utc(time), 0.0, 0.0) for time in times],
        "ts timestamp, lat double, lon double",
    )


def test_nearest_station_join_returns_null_when_report_is_missing(spark, reports):
    dated_df = reports.withColumn("local_date", to_date("ts"))
    network = Network.of(dated_df, "station", ["v"], KILOMETRES, per_day=False)
    matched_df = network.search.nearest(
        create_probe_df(spark, "2019-10-28 12:00", "2019-10-28 12:10")
    )
    result_df = network.values_at(matched_df).orderBy("ts").select("station", "v")
    assert collect_rows(result_df) == [("near", 1), ("near", None)]


def test_as_of_join_falls_back_to_farther_station_within_same_local_day(spark, reports):
    expected = {
        "2019-10-28 11:59": (None, None),
        "2019-10-28 12:09": ("near", 1),
        "2019-10-28 12:24": ("far", 3),
        "2019-10-29 06:59": ("far", 4),
        "2019-10-29 07:00": (None, None),
    }
    result_df = as_of(
        create_probe_df(spark, *expected), "ts", reports, ["station", "v"], 5, ZONE
    )
    assert collect_rows(result_df.orderBy("ts").select("station", "v")) == list(
        expected.values()
    )


def test_as_of_join_ignores_reports_outside_tolerance(spark, reports):
    probe_df = create_probe_df(spark, "2019-10-28 12:34", "2019-10-28 12:35")
    result_df = as_of(
        probe_df, "ts", reports, ["station", "v"], 5, ZONE, timedelta(minutes=9)
    )
    assert collect_rows(result_df.orderBy("ts").select("v")) == [(4,), (None,)]


def test_join_first_match_keeps_first_reporting_sensor_even_with_null_values(
    either_spark,
):
    cell_rows = [
        ("a", 1, [7, 8, 9]),
        ("b", 2, [7, 8, 9]),
        ("c", 3, [7, 8, 9]),
        ("d", 1, []),
    ]
    cells_df = create_local_df(
        either_spark, cell_rows, "cell string, hour int, ids array<int>"
    )
    readings = [(8, 1, None), (9, 1, 50.0), (9, 2, 60.0)]
    readings_df = create_local_df(
        either_spark, readings, "id int, hour int, humidity double"
    )
    result_df = join_first_match(
        cells_df, "ids", 3, readings_df, "id", ["hour"], "rank"
    ).orderBy("cell")
    assert collect_rows(result_df.select("id", "rank", "humidity")) == [
        (8, 2, None),
        (9, 3, 60.0),
        *[(None, None, None)] * 2,
    ]


def test_curate_facts_keeps_null_flags_and_labels_local_time_of_day(spark):
    flag_cases = [
        (1.0, None, None),
        (2.0, True, False),
        (3.0, False, True),
        (None, False, False),
    ]
    rows = [
        (utc("2020-11-02 07:50"), date(2020, 11, 1), "090", 4.0, *row)
        for row in flag_cases
    ]
    schema = """ts timestamp, local_date date, wind_direction string, wind_speed double,
        um2_5 double, sys_maint_reqd boolean, high_reading_flag boolean"""
    facts_df = create_local_df(spark, rows, schema)
    (curated_row,) = collect_rows(curate_facts(facts_df, ZONE))
    assert curated_row == (*rows[0], "202011", 0, "Weekend", "evening", "East")
    assert collect_rows(
        curate_facts(facts_df, ZONE, keep_high_readings=True).select("um2_5")
    ) == [(1,), (3,)]


def test_date_spines_handle_dst_transitions_and_month_ends(either_spark):
    def create_date_range_df(start_date, end_date):
        return create_local_df(
            either_spark, [(start_date, end_date)], "first date, last date"
        )

    hours_df = hour_spine(
        create_date_range_df(date(2019, 3, 10), date(2019, 11, 3)), ZONE
    )
    hours_per_day = collect_multiset(hours_df.select(col("local_date").cast("string")))
    assert [
        hours_per_day[day,] for day in ("2019-03-10", "2019-06-01", "2019-11-03")
    ] == [23, 24, 25]
    assert collect_rows(
        month_spine(create_date_range_df(date(2020, 1, 31), date(2020, 2, 1)))
    ) == [
        (date(2020, 1, 1), date(2020, 1, 31)),
        (date(2020, 2, 1), date(2020, 2, 29)),
    ]


def test_returns_latest_available_date_on_or_before_each_day(spark):
    days = [date(2020, 11, day) for day in range(1, 6)]
    probe_df = create_local_df(spark, [(day,) for day in days * 2], "as_of date")
    available_df = create_local_df(spark, [(days[1],), (days[3],)], "local_date date")
    expected = [None, days[1], days[1], days[3], days[3]]
    assert sorted(collect_rows(latest_date_as_of(probe_df, available_df))) == list(
        zip(days, expected, strict=True)
    )


def test_sensor_missing_from_one_poll_is_counted_as_removed_then_added(spark):
    polls = {
        "202010311900.parquet": [(1, 10), (2, None), (3, None)],
        "202010311905.parquet": [(2, 5), (2, None), (3, 7)],
        "202010312000.parquet": [(1, 99)],
        "latest.parquet": [(4, 1)],
    }
    rows = [
        (file_name, *entry) for file_name, entries in polls.items() for entry in entries
    ]
    records = [
        {
            "record_id": record_id,
            "file_name": file_name,
            "sensor_id": sensor_id,
            "last_seen": last_seen,
        }
        for record_id, (file_name, sensor_id, last_seen) in enumerate(rows)
    ]
    changes_df = diff_consecutive_polls(
        spark.createDataFrame(make_raw_table("sensor_snapshots", records))
    )
    assert [row[2:] for row in sorted(collect_rows(changes_df))] == [
        (2, 0, 1, -1, 1),
        (1, 1, 2, -1, 0),
    ]
