"""Tests that incremental nightly loads match a full run regardless of delivery order."""

import json
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from sensorgrid import jobs
from sensorgrid.plans.facts import catch_up
from tests.support import (
    ReferenceSql,
    assert_tables_equal,
    list_parquet_files,
    append_raw_file,
    link_tables,
    collect_rows,
    utc,
)

OCTOBER_31 = date(2020, 10, 31)
NOVEMBER_1 = date(2020, 11, 1)
SOURCES = ("feed_payloads", "sensor_snapshots", "weather_lines", "monitor_records")
TABLES = {
    "facts": "SELECT * EXCLUDE (city) FROM fuse_daily_facts",
    "monthly_facts": "SELECT * FROM curate_monthly_facts",
    "facts_training_table": "SELECT * FROM facts_training_table",
}


def assert_matches_full_run(spark, data_dir, out_dir):
    reference = ReferenceSql(data_dir)
    for name, sql in TABLES.items():
        expected = reference.query(sql)
        stored_df = spark.read.schema(from_arrow_schema(expected.schema)).parquet(
            f"{out_dir}/{name}"
        )
        assert_tables_equal(stored_df.select(expected.column_names), expected)


@pytest.fixture(scope="module")
def loaded(spark, tiny_dir, tmp_path_factory):
    """Return the data and output directories after two nightly loads, each of a random half."""
    data_dir, out_dir = (tmp_path_factory.mktemp(name) for name in ("data", "out"))
    for batch in (0, 1):
        for source in SOURCES:
            table = pq.read_table(Path(tiny_dir) / f"{source}.parquet")
            append_raw_file(
                data_dir,
                source,
                table.take(np.random.default_rng(4).permutation(len(table))[batch::2]),
            )
        link_tables(tiny_dir, data_dir)
        jobs.load_night(spark, str(data_dir), str(out_dir))
    return data_dir, out_dir


def test_late_data_from_all_sources_propagates_to_all_tables(spark, loaded):
    assert_matches_full_run(spark, *loaded)


def test_load_without_new_deliveries_skips_writes_and_raw_reads(
    spark, loaded, reported
):
    data_dir, out_dir = loaded
    files_before = list_parquet_files(out_dir)
    backups = {
        file: file.read_bytes()
        for name in SOURCES
        for file in data_dir.glob(f"{name}.parquet/*")
    }
    try:
        # Deliberately corrupt the raw files so that any read fails.
        for file in backups:
            file.write_bytes(b"unreadable")
        stats = jobs.load_night(spark, str(data_dir), str(out_dir)).toPandas()
    finally:
        for file, content in backups.items():
            file.write_bytes(content)
    assert (
        reported("night")["rebuilt"] == []
        and list_parquet_files(out_dir) == files_before
    )
    assert stats.n_facts.all() and not stats.n_added.any() and not stats.n_revised.any()


def test_retry_applies_revision_and_flags_to_affected_partition_only(
    spark, loaded, reported, monkeypatch
):
    data_dir, out_dir = loaded
    facts = ReferenceSql(data_dir).query(
        f"FROM fuse_daily_facts WHERE local_date = '{OCTOBER_31}'"
    )
    # Synthetic data: one revised reading, plus snapshots that flag every fact on its date.
    fact = facts.to_pylist()[0]
    entry = {"created_at": f"{fact['ts']:%Y-%m-%dT%H:%M:%S}Z", "field4": "123"}
    revision = {
        "fetch_id": 2**62,
        "sensor_id": fact["sensor_id"],
        "channel": "secondary",
    }
    revision |= {"http_status": 200, "body": json.dumps({"feeds": [entry]})}
    flag_fields = {"file_name": "202011010655.parquet", "high_reading_flag": 1}
    flagged_snapshots = [
        {
            **row,
            **flag_fields,
            "record_id": 2**62 + i,
            "last_seen": int(row["ts"].timestamp()),
        }
        for i, row in enumerate(
            facts.select(["sensor_id", "ts", "lat", "lon"]).to_pylist()
        )
    ]
    append_raw_file(data_dir, "feed_payloads", [revision])
    append_raw_file(data_dir, "sensor_snapshots", flagged_snapshots)
    files_before = list_parquet_files(out_dir)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            catch_up, "replace_training_rows", Mock(side_effect=InterruptedError)
        )
        jobs.load_night(spark, str(data_dir), str(out_dir))
    pending = sorted(
        row[:3]
        for row in collect_rows(jobs.pending_deliveries(spark, *map(str, loaded)))
    )
    assert pending == [
        (OCTOBER_31, "payloads", 1),
        (OCTOBER_31, "polls", len(flagged_snapshots)),
    ]

    stats = (
        jobs.load_night(spark, str(data_dir), str(out_dir))
        .toPandas()
        .set_index("local_date")
    )
    assert reported("night")["rebuilt"] == [str(OCTOBER_31)]
    assert stats.n_monthly[OCTOBER_31] == stats.n_training[OCTOBER_31] == 0
    assert stats.n_facts[OCTOBER_31] == len(facts) and stats.n_training[NOVEMBER_1] > 0
    changed_partitions = {
        file.parent.name for file in files_before - list_parquet_files(out_dir)
    }
    assert changed_partitions == {f"local_date={OCTOBER_31}"}
    assert_matches_full_run(spark, data_dir, out_dir)


def test_each_replayed_load_matches_full_run_on_data_fetched_so_far(
    spark, tiny_dir, tiny_sql, tmp_path
):
    payloads = pq.read_table(Path(tiny_dir) / "feed_payloads.parquet")
    is_late = pc.and_(
        pc.equal(payloads["channel"], "primary"), np.arange(len(payloads)) % 3 == 0
    )
    is_late = pc.or_(is_late, np.arange(len(payloads)) % 7 == 0)
    fetched_at = pc.if_else(is_late, utc("2020-11-05 08:00"), utc("2020-11-05 07:59"))
    payloads = payloads.drop_columns("fetched_at").append_column(
        "fetched_at", fetched_at
    )
    for name, table in (
        ("early", payloads.filter(pc.invert(is_late))),
        ("all", payloads),
    ):
        append_raw_file(tmp_path / name, "feed_payloads", table)
        link_tables(tiny_dir, tmp_path / name)

    stats_df = jobs.catch_up_late_deliveries(spark, str(tmp_path / "all"))
    early_sql = ReferenceSql(tmp_path / "early")
    first_load = early_sql.query(
        "SELECT * REPLACE (DATE '2020-11-04' AS run_date) FROM load_night"
    )
    tiny_sql.connection.register("early_facts", early_sql.result("fuse_daily_facts"))
    second_load = tiny_sql.query("""SELECT n.* REPLACE (
            DATE '2020-11-05' AS run_date, added AS n_added, revised AS n_revised)
        FROM load_night n JOIN (
            SELECT f.local_date, count(*) - count(e.ts) AS added, count(e.ts) FILTER (
                (f.um2_5, f.temperature, f.humidity)
                IS DISTINCT FROM (e.um2_5, e.temperature, e.humidity)) AS revised
            FROM fuse_daily_facts f
            LEFT JOIN early_facts e ON e.sensor_id = f.sensor_id AND e.ts = f.ts
            GROUP BY ALL
        ) USING (local_date)""")
    assert all(pc.sum(second_load[name]).as_py() for name in ("n_added", "n_revised"))
    assert_tables_equal(
        stats_df,
        spark.createDataFrame(first_load).union(spark.createDataFrame(second_load)),
    )


def test_daily_ingest_propagates_late_channel_to_monthly_facts(
    spark, tiny_dir, tmp_path
):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    payloads = pq.read_table(Path(tiny_dir) / "feed_payloads.parquet")
    for channel in ("secondary", "primary"):
        append_raw_file(
            data_dir,
            "feed_payloads",
            payloads.filter(pc.equal(payloads["channel"], channel)),
        )
        link_tables(tiny_dir, data_dir)
        jobs.run_daily_ingest(spark, str(data_dir), str(out_dir))
    jobs.facts_training_table(spark, str(data_dir), str(out_dir))
    assert_matches_full_run(spark, data_dir, out_dir)
