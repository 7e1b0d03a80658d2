"""Tests for raw source parsing. All payloads and lines, valid or malformed, are synthetic."""

import json
from datetime import date

import pytest

from sensorgrid import Dates, jobs
from sensorgrid.runtime import create_local_df
from sensorgrid.sources.requests import parse_requests
from sensorgrid.sources.shapes import (
    explode_polygon_rings,
    read_features,
    explode_ring_edges,
)
from sensorgrid.sources.snapshots import read_poll_files
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import (
    read_raw_table,
    read_lines,
    read_table,
    write_table,
)
from sensorgrid.sources.weather import parse_catalog, parse_reports
from tests.support import (
    assert_tables_equal,
    collect_multiset,
    temporary_conf,
    append_raw_file,
    collect_rows,
    utc,
)

HEADER = "11111KAAA AAA20200927202010109/27/20 20:20:31 5-MIN KAAA 280420Z"


def create_lines_df(spark, lines):
    return create_local_df(spark, enumerate(lines), "line_id bigint, raw_line string")


def make_payload(fetch_id, channel, *entries, **overrides):
    body = json.dumps({"channel": {"id": 1}, "feeds": entries})
    row = {"fetch_id": fetch_id, "sensor_id": 1, "channel": channel, "http_status": 200}
    return row | {"fetched_at": utc("2020-11-01"), "body": body} | overrides


def make_entry(time, **fields):
    return {"created_at": f"2020-10-31T{time}Z", **fields}


def test_rows_with_malformed_stats_are_retained_and_counted(spark, tmp_path, reported):
    full_json = '{"v1":4.9,"v2":"x","v3":{"a":[1]},"v4":NaN,"v6":2,"extra":1,"timeSinceModified":80}'
    parseable = [full_json, "{'v1': 4.9, 'v2': None, 'v6': 2, 'timeSinceModified': 80}"]
    malformed = [
        None,
        "5",
        "[]",
        full_json + " x",
        full_json * 2,
        *(full_json[:n] for n in range(len(full_json))),
    ]
    records = [
        {
            "record_id": record_id,
            "sensor_id": 1,
            "file_name": "notes.txt",
            "stats": stats,
        }
        for record_id, stats in enumerate(parseable + malformed)
    ]
    append_raw_file(tmp_path, "sensor_snapshots", records)
    result = jobs.ingest_snapshots(spark, str(tmp_path))
    stats_df = result.select(
        "poll_ts", "avg_10m", "avg_30m", "avg_6h", "since_modified_ms"
    )
    assert collect_multiset(stats_df) == {
        (None, 4.9, None, None, 80): len(parseable),
        (None,) * 5: len(malformed),
    }
    assert reported("snapshots ingested")["unreadable_stats"] == len(malformed)


def test_rejects_malformed_json_and_nonstandard_numbers(spark, tmp_path, reported):
    bodies = [
        '{"feeds":[]},"x":1',
        '{"feeds":[]}}]} junk',
        '{"feeds":[{"field1":NaN}]}',
    ]
    bodies += [
        '{"feeds":[]},"x":null',
        '{"feeds":[]}}} junk',
        '{},"document":{"feeds":[]}',
    ]
    payloads = [
        make_payload(fetch_id, "secondary", body=body)
        for fetch_id, body in enumerate(bodies)
    ]
    append_raw_file(
        tmp_path, "feed_payloads", [*payloads, make_payload(9, "secondary")]
    )
    jobs.ingest_feeds(spark, str(tmp_path))
    assert reported("feed payloads") == {
        "tried": len(bodies) + 1,
        "failed": len(bodies),
    }
    assert jobs.feed_fetch_report(spark, str(tmp_path)).first().n_bad_body == len(
        bodies
    )

    stats = [
        '{"v1":1},"x":1',
        '{"v1":1},"x":{}',
        '{"v1":"1d"}',
        '{"v1":"7f"}',
        '{"v1":"0x1p3"}',
    ]
    append_raw_file(
        tmp_path,
        "sensor_snapshots",
        [{"stats": text} for text in [*stats, '{"v1":2.5}']],
    )
    means = jobs.ingest_snapshots(spark, str(tmp_path)).select("avg_10m")
    assert collect_multiset(means) == {(None,): len(stats), (2.5,): 1}


def test_poll_files_are_flattened_in_arrival_order(spark, tmp_path):
    for file_name, sensor_ids in (
        ("202010311905.json", [3]),
        ("202010311900.json", [2, 1]),
    ):
        poll = {
            "version": "1",
            "results": [{"ID": n, "lat": 1.5, "unknown": 0} for n in sensor_ids],
        }
        (tmp_path / file_name).write_text(json.dumps(poll, indent=1))
    records = read_poll_files(spark, str(tmp_path), "json", {"sensor_id": "ID"})
    assert sorted(
        collect_rows(records.select("record_id", "file_name", "sensor_id", "lat"))
    ) == [
        (1, "202010311900.json", 2, 1.5),
        (2, "202010311900.json", 1, 1.5),
        (3, "202010311905.json", 3, 1.5),
    ]


def test_deduplicates_to_latest_entry_per_channel_without_merging_fields(
    spark, tmp_path
):
    payloads = [
        make_payload(
            5,
            "secondary",
            make_entry("19:00:10", field4="1"),
            make_entry("19:00:50", field4="2"),
        ),
        make_payload(1, "secondary", make_entry("19:00:00", field3="9", field4="9")),
        make_payload(
            2,
            "secondary",
            7,
            None,
            make_entry("25:00:00"),
            make_entry("19:10:00", field4=3, other=1),
        ),
        make_payload(
            3,
            "primary",
            make_entry("19:00:00", field6="61"),
            make_entry("19:20:00", field6="62"),
        ),
        make_payload(4, "secondary", make_entry("19:30:00", field4="inf")),
        make_payload(6, "Secondary", make_entry("19:40:00", field4="1")),
    ]
    append_raw_file(tmp_path, "feed_payloads", payloads)
    readings = jobs.ingest_feeds(spark, str(tmp_path)).select(
        "ts", "um1_0", "um2_5", "temperature"
    )
    assert sorted(collect_rows(readings)) == [
        (utc("2020-10-31 19:00"), None, 2.0, 61.0),
        (utc("2020-10-31 19:10"), None, 3.0, None),
        (utc("2020-10-31 19:30"), None, None, None),
    ]


def test_invalid_payloads_are_skipped_and_counted(spark, tmp_path, reported):
    body = make_payload(0, "secondary", make_entry("19:00:00", field4="1"))["body"]
    bodies = [
        None,
        "-1",
        '{"feeds":{}}',
        body + "}",
        *(body[:n] for n in range(len(body))),
    ]
    bodies.append(body.replace('"1"', '"1\n'))
    invalid = [make_payload(n, "secondary", body=text) for n, text in enumerate(bodies)]
    invalid += [
        make_payload(-n, "secondary", body=body, http_status=s)
        for n, s in ((1, None), (2, 503))
    ]
    append_raw_file(
        tmp_path, "feed_payloads", [*invalid, make_payload(-3, "secondary")]
    )
    assert jobs.ingest_feeds(spark, str(tmp_path)).count() == 0
    assert reported("feed payloads") == {
        "tried": len(invalid) + 1,
        "failed": len(invalid),
    }


def test_incremental_ingest_parses_payloads_once_and_includes_late_arrivals(
    spark, tmp_path, reported
):
    def ingest(*payloads):
        append_raw_file(tmp_path, "feed_payloads", payloads)
        date_range = Dates(date(2020, 10, 31), date(2020, 10, 31))
        readings = jobs.ingest_feeds(
            spark, str(tmp_path), str(tmp_path / "out"), dates=date_range
        )
        return (
            collect_rows(readings.select("um2_5")),
            reported("feed payloads")["tried"],
        )

    late_payload = make_payload(
        2, "secondary", make_entry("19:00:00", field4="2"), fetched_at=utc("2020-11-20")
    )
    assert ingest(make_payload(1, "secondary", make_entry("19:00:00", field4="1"))) == (
        [(1.0,)],
        1,
    )
    assert ingest(late_payload) == ([(2.0,)], 1)
    assert ingest() == ([(2.0,)], 0)


def test_parses_wind_tokens(spark):
    cases = {
        "28012KT 10SM CLR": (None, True, "280", 12.0, None, False, None, False),
        "AUTO\t21015G24KT 180V240 $ ": (
            "AUTO",
            True,
            "210",
            15.0,
            24.0,
            True,
            "180V240",
            True,
        ),
        "VRB03KT 10SM": (None, True, "VRB", 3.0, None, True, None, False),
        "AUTO 10SM 180V240": ("AUTO", False, None, None, None, False, None, False),
        "COR 11KT": ("COR", True, "11K", None, None, False, None, False),
        "": (None, False, None, None, None, False, None, False),
    }
    parsed = parse_reports(
        create_lines_df(spark, [f" {HEADER} {body}" for body in cases])
    )
    wind = parsed.orderBy("line_id").select(
        *("report_modifier", "wind_data", "wind_direction", "wind_speed", "gust_speed"),
        *("variable_winds", "variable_wind_info", "sys_maint_reqd"),
    )
    assert collect_rows(wind) == list(cases.values())
    headers = parsed.select("is_report", "wban_number", "call_sign", "ts", "rec_length")
    assert set(collect_rows(headers)) == {
        (True, "11111", "KAAA", utc("2020-09-28 04:20"), 101)
    }


def test_malformed_text_lines_are_quarantined(spark, tmp_path):
    malformed = ["", HEADER[:40], "#" + HEADER]
    malformed += [HEADER.replace("0927", "0931"), HEADER.replace("1KAAA", "1")]
    input_dir = tmp_path / "weather_lines.txt"
    input_dir.mkdir()
    (input_dir / "64010KAAA202009").write_text("\n".join([*malformed, HEADER]))
    reports = jobs.parse_weather_reports(
        spark, str(tmp_path), str(tmp_path / "out"), fmt="txt"
    )
    assert collect_rows(reports.select("line_id", "file_name")) == [
        (len(malformed) + 1, "64010KAAA202009")
    ]
    store = Store(spark, tmp_path / "out")
    rejected = store.load("rejected_weather_lines", "file_name string, raw_line string")
    assert sorted(collect_rows(rejected)) == sorted(
        ("64010KAAA202009", line) for line in malformed
    )


def test_corrections_replace_wind_reports_unless_speed_is_missing(spark, tmp_path):
    other_header = HEADER.replace("11111KAAA", "22222KBBB")
    lines = [
        f"{HEADER} 28012KT",
        f"{HEADER} COR 09007KT",
        f"{HEADER} COR 11KT",
        f"{other_header} 28012KT",
    ]
    (tmp_path / "weather_lines.txt").write_text("\n".join(lines))
    (tmp_path / "station_lines.txt").write_text(
        "000001 11111 OLD SITE +37.100 -122.000 +0001.0 19900101 19991231\n"
        "000001 11111 NEW SITE +37.200 -122.000 +0001.0 20000101 20201102\n"
        "000002 22222 UNLISTED +37.300 -122.000 +0001.0 20000101 20201102\n"
    )
    wind = jobs.daily_weather(spark, str(tmp_path), call_signs=["KAAA"], fmt="txt")
    assert collect_rows(wind.select("wban_number", "lat", "wind_speed")) == [
        ("11111", 37.2, 7)
    ]


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "b").write_text("\n".join(str(n) for n in range(301, 1001)))
    (tmp_path / "a").write_text("\n".join(str(n) for n in range(1, 301)))
    with temporary_conf(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        lines = collect_rows(
            read_lines(spark, str(tmp_path)).select("line_id", "raw_line")
        )
    assert sorted(lines) == [(n, str(n)) for n in range(1, 1001)]


def test_parses_catalog_and_skips_invalid_lines(spark):
    lines = [
        "USAF   WBAN  STATION NAME",
        "A00045 03363 PIER A+B -1  XA   -35.963 +002.092 -0004.0 20060101 20201102  ",
        "000046 99999 +1 +2 +3 20060101 20060102",
        "000047 03364 NO PLACE                                   20060101 20201102",
        "000048 03365 NO DAY           +35.963 -122.092 +0429.0 20060230 20201102",
    ]
    catalog = parse_catalog(create_lines_df(spark, lines)).drop("line_id", "begin_date")
    assert collect_rows(catalog) == [
        ("A00045", "03363", "PIER A+B -1  XA", -35.963, 2.092, -4.0, date(2020, 11, 2)),
        ("000046", "99999", "", 1.0, 2.0, 3.0, date(2006, 1, 2)),
    ]


def test_request_validation_returns_first_matching_status(spark):
    cases = {
        (None, None, "x"): ("missing sw", None, None),
        ("x", "", "1"): ("missing ne", None, None),
        ("1, 2", "x", "1"): ("invalid sw", None, None),
        ("1,2", "3.,4", "x"): ("invalid ne", None, None),
        ("1,2", "3,4\n", "1"): ("invalid ne", None, None),
        ("1,2", "3,4", "2.5"): ("invalid q", None, None),
        ("1,2", "3,4", "1234567890"): ("invalid q", None, None),
        ("991,-2.5", "3,4", None): ("ok", -2.5, 0),
        ("1,2", "3,4", "-3"): ("ok", 2.0, -3),
    }
    rows = [(request_id, *case) for request_id, case in enumerate(cases)]
    requests = create_local_df(
        spark, rows, "request_id bigint, sw string, ne string, q string"
    )
    assert collect_rows(
        parse_requests(requests).select("status", "sw_lon", "q")
    ) == list(cases.values())


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_monitor_ingest_is_consistent_across_file_formats(
    spark, tiny_dir, tiny_sql, tmp_path, fmt
):
    records = read_raw_table(spark, tiny_dir, "monitor_records")
    write_table(records, str(tmp_path / f"monitor_records.{fmt}"), fmt)
    actual = jobs.ingest_monitors(spark, str(tmp_path), fmt=fmt)
    assert_tables_equal(actual, tiny_sql.result("ingest_monitors"))


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_edge_case_values_round_trip(spark, tmp_path, fmt):
    names = [
        'Café "A", Inc.',
        "two\nlines",
        "a\r\nb",
        " padded ",
        "",
        None,
        "00476",
        "back\\",
        "#",
    ]
    rows = [
        (name, 0.1 + n / 3, [n, 2**40] if n else None) for n, name in enumerate(names)
    ]
    df = create_local_df(
        spark, rows, "name string, pm double, ids array<bigint>"
    ).coalesce(1)
    write_table(df, str(tmp_path / "t"), fmt)
    assert collect_rows(read_table(spark, str(tmp_path / "t"), df.schema, fmt)) == rows


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "emitters.csv").write_text(
        ',pm,lat,lon,emitter_id,city,street,facility_name\n0,1.5,1,2,7,,,"Mill, ""Old""\nEast"\n'
    )
    emitters = jobs.major_emitters(spark, str(tmp_path), fmt="csv")
    assert collect_rows(emitters) == [(7, 'Mill, "Old"\nEast', 1.0, 2.0, 1.5, True)]


def test_feature_collections_are_exploded_into_edges(spark, tmp_path):
    triangle = [[0, 0], [1, 0], [0, 1.5], [0, 0]]
    geometries = [
        {"type": "Point", "coordinates": [0, 0]},
        {"coordinates": [[triangle], [triangle, triangle]], "type": "MultiPolygon"},
    ]
    features = [
        {"properties": {"name": "Lake", "depth": 3}, "geometry": g} for g in geometries
    ]
    (tmp_path / "map.geojson").write_text(json.dumps({"features": features}, indent=1))
    edges = explode_ring_edges(
        explode_polygon_rings(read_features(spark, str(tmp_path)))
    )
    edges_per_ring = collect_multiset(
        edges.select("feature_id", "area_name", "polygon_no", "ring_no")
    )
    assert edges_per_ring == {
        (1, "Lake", 0, 0): 3,
        (1, "Lake", 1, 0): 3,
        (1, "Lake", 1, 1): 3,
    }
    assert (1, 1, 0, 0, 1.5) in collect_multiset(
        edges.select("edge_no", "lon1", "lat1", "lon2", "lat2")
    )
