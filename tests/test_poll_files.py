"""Tests for unpacking poll files. All records and corruption are synthetic."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sensorgrid import jobs
from sensorgrid.sources.tables import read_raw_table
from sensorgrid.streaming.polls import UNREADABLE_POLLS_TABLE
from tests.support import make_raw_table, collect_rows, fail_after_next_write, utc

NAMES = (
    None,
    "",
    "nan",
    "None",
    ' it\'s "x" \\ \t\n\x00',
    "é中🙂\U000e0001",
    "'lat': None}",
)
LATS = (None, math.nan, math.inf, -math.inf, 1e-320, -0.0, 37.123456789012345)
RECORDS = [
    {
        "sensor_id": 2**62 + i,
        "sensor_name": name,
        "lat": lat,
        "stats": '{"v1": None, \'cut',
    }
    for i, (name, lat) in enumerate(zip(NAMES, LATS, strict=True))
]


def write_poll_file(polls_dir, minute, results):
    polls_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.table({"results": [results]}), polls_dir / f"2020103119{minute}.parquet"
    )


def test_struct_and_text_records_survive_restart_and_feed_downstream_jobs(
    spark, tmp_path
):
    def run_job():
        return jobs.unpack_poll_files(spark, str(polls_dir), out_dir)

    polls_dir = tmp_path / "polls"
    out_dir = str(tmp_path / "out")
    write_poll_file(polls_dir, "10", [*RECORDS, RECORDS[0]])
    assert run_job().count() == len(RECORDS) + 1
    write_poll_file(polls_dir, "05", list(map(repr, RECORDS)))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_next_write(patch)
        run_job()

    actual_df = (
        run_job().select("poll_ts", "record_no", "from_text", *RECORDS[0]).orderBy(1, 2)
    )
    expected = [
        (
            utc(f"2020-10-31 19:{minute}"),
            record_no,
            minute == "05",
            *map(repr, record.values()),
        )
        for minute, records in (("05", RECORDS), ("10", [*RECORDS, RECORDS[0]]))
        for record_no, record in enumerate(records, 1)
    ]
    assert [
        (*row[:3], *map(repr, row[3:])) for row in collect_rows(actual_df)
    ] == expected

    expected_columns = make_raw_table("sensor_snapshots", []).column_names
    assert (
        read_raw_table(spark, out_dir, "sensor_snapshots").columns == expected_columns
    )
    expected_ids = [
        (int(ts.timestamp()) // 60 << 31) + record_no for ts, record_no, *_ in expected
    ]
    for job in (jobs.ingest_snapshots, jobs.stream_snapshots):
        assert (
            sorted(job(spark, out_dir).toArrow()["record_id"].to_pylist())
            == expected_ids
        )


def test_corrupt_files_and_records_are_reported_without_losing_valid_records(
    spark, tmp_path, reported
):
    polls_dir = tmp_path / "polls"
    out_dir = tmp_path / "out"
    text_records = [
        "{'ID': 1}",
        "{'ID': 2",
        None,
        "[3]",
        "{'ID': 'four'}",
        "{'ID': exit()}",
    ]
    text_records += ["{'ID': '7'}", f"{{'ID': {2**70}}}", "{'ID': 9, 'new': [1, 'a']}"]
    write_poll_file(polls_dir, "00", text_records)
    write_poll_file(polls_dir, "05", [{"ID": 11}, None, {"ID": 13}])
    write_poll_file(polls_dir, "10", [])
    write_poll_file(polls_dir, "99", [{"ID": 21}])
    (polls_dir / "202010311915.parquet").write_bytes(b"PAR1 cut off")
    pq.write_table(pa.table({"error": ["busy"]}), polls_dir / "202010311920.parquet")

    actual_df = jobs.unpack_poll_files(
        spark, str(polls_dir), str(out_dir), members={"sensor_id": "ID"}
    )
    record_no_by_sensor = dict(collect_rows(actual_df.select("sensor_id", "record_no")))
    assert record_no_by_sensor == {1: 1, 7: 7, 9: 9, 11: 1, 13: 3}
    assert reported("poll files") == {"records": 5, "bad_records": 7, "bad_files": 3}
    bad_files_df = spark.read.parquet(str(out_dir / UNREADABLE_POLLS_TABLE)).where(
        "record_no IS NULL"
    )
    assert sorted(name[10:12] for name, *_ in collect_rows(bad_files_df)) == [
        "15",
        "20",
        "99",
    ]
