"""Streaming results match batch results regardless of file order or restarts."""

import json
import os
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sensorgrid import jobs
from sensorgrid.runtime import create_local_df
from sensorgrid.sources.store import Store
from sensorgrid.streaming import facts as live_facts
from sensorgrid.streaming.batches import BatchMergeLog
from sensorgrid.streaming.facts import LIVE_FACTS_TABLE
from sensorgrid.streaming.predictions import maintain_sliding_summary
from tests.support import (
    assert_tables_equal,
    list_parquet_files,
    append_raw_file,
    link_tables,
    collect_rows,
    fail_after_next_write,
    utc,
)

SOURCES = {
    "stream_snapshots": "sensor_snapshots",
    "stream_new_reports": "sensor_snapshots",
    "stream_timely_reports": "sensor_snapshots",
    "stream_registry": "sensor_snapshots",
    "stream_monitors": "monitor_records",
    "stream_fused_facts": "feed_payloads",
}


@pytest.mark.parametrize("job", SOURCES)
def test_stream_matches_batch_with_out_of_order_input_and_restarts(
    spark, tiny_dir, tiny_sql, tmp_path, job
):
    def run_job():
        return getattr(jobs, job)(spark, str(data_dir), str(tmp_path / "out"))

    data_dir, source = tmp_path / "data", SOURCES[job]
    rows = pq.read_table(Path(tiny_dir) / f"{source}.parquet")
    early_indices, late_indices = np.array_split(
        np.random.default_rng(11).permutation(len(rows)), 2
    )
    append_raw_file(data_dir, source, [])
    link_tables(tiny_dir, data_dir)
    assert run_job().count() == 0
    append_raw_file(data_dir, source, rows.take(early_indices))
    assert run_job().count() > 0
    append_raw_file(data_dir, source, rows.take(late_indices))
    if job != "stream_snapshots":
        with pytest.MonkeyPatch.context() as patch:
            fail_after_next_write(patch)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                run_job()
    assert_tables_equal(run_job(), tiny_sql.result(job))


def test_facts_wait_for_late_polls_and_stations_and_revision_rewrites_one_partition(
    spark, tiny_dir, tiny_sql, tmp_path, reported
):
    def run_job():
        return jobs.stream_fused_facts(spark, str(data_dir), str(tmp_path / "out"))

    data_dir = tmp_path / "data"
    table_path = tmp_path / "out" / LIVE_FACTS_TABLE
    late_sources = ("sensor_snapshots", "weather_lines", "monitor_records")
    for source in late_sources:
        append_raw_file(data_dir, source, [])
    append_raw_file(
        data_dir,
        "feed_payloads",
        pq.read_table(Path(tiny_dir) / "feed_payloads.parquet"),
    )
    link_tables(tiny_dir, data_dir)
    assert run_job().count() == 0 < reported("live facts")["awaiting_polls"]
    for sources in (late_sources[:1], late_sources[1:]):
        for source in sources:
            append_raw_file(
                data_dir, source, pq.read_table(Path(tiny_dir) / f"{source}.parquet")
            )
        facts = run_job().toArrow()
    assert_tables_equal(facts, tiny_sql.result("stream_fused_facts"))

    fact = facts.to_pylist()[0]
    files_before = list_parquet_files(table_path)
    # Synthetic revision of an existing reading.
    entry = {"created_at": f"{fact['ts']:%Y-%m-%dT%H:%M:%S}Z", "field4": "12345"}
    revision = {
        "fetch_id": 2**62,
        "sensor_id": fact["sensor_id"],
        "channel": "secondary",
    }
    revision |= {"http_status": 200, "body": json.dumps({"feeds": [entry]})}
    append_raw_file(data_dir, "feed_payloads", [revision])
    assert run_job().where("um2_5 = 12345").count() == 1
    assert (
        len({file.parent for file in list_parquet_files(table_path) - files_before})
        == 1
        < len(files_before)
    )


def test_late_addresses_and_station_metadata_update_only_affected_facts(
    spark, tiny_dir, tiny_sql, tmp_path, monkeypatch
):
    def run_job():
        return jobs.stream_fused_facts(spark, str(data_dir), str(tmp_path / "out"))

    def get_enrichment_flags(facts_df):
        return tuple(
            n > 0 for n in facts_df.agg(count("wban_number"), count("city")).first()
        )

    data_dir = tmp_path / "data"
    table_path = tmp_path / "out" / LIVE_FACTS_TABLE
    late_tables = {
        name: pq.read_table(f"{tiny_dir}/{name}.parquet")
        for name in ("station_lines", "addresses")
    }
    for source in late_tables:
        append_raw_file(data_dir, source, [])
    link_tables(tiny_dir, data_dir)
    assert get_enrichment_flags(run_job()) == (False, False)
    append_raw_file(data_dir, "station_lines", late_tables["station_lines"])
    assert get_enrichment_flags(run_job()) == (True, False)
    append_raw_file(data_dir, "addresses", late_tables["addresses"])
    assert_tables_equal(run_job(), tiny_sql.result("stream_fused_facts"))

    files_before = list_parquet_files(table_path)
    monkeypatch.setattr(live_facts, "read_context", Mock(wraps=live_facts.read_context))
    append_raw_file(
        data_dir,
        "addresses",
        [{"address_id": 2**40, "lat": 1.0, "lon": 2.0, "city": "Nowhere"}],
    )
    run_job()
    assert (
        list_parquet_files(table_path) == files_before
        and not live_facts.read_context.called
    )


def test_feed_only_micro_batches_reuse_context(
    spark, tiny_dir, tiny_sql, tmp_path, monkeypatch
):
    payloads = pq.read_table(Path(tiny_dir) / "feed_payloads.parquet")
    data_dir = tmp_path / "data"
    for indices in np.array_split(
        np.random.default_rng(3).permutation(len(payloads)), 3
    ):
        append_raw_file(data_dir, "feed_payloads", payloads.take(indices))
    link_tables(tiny_dir, data_dir)
    for func_name in ("read_context", "fuse"):
        monkeypatch.setattr(
            live_facts, func_name, Mock(wraps=getattr(live_facts, func_name))
        )
    result_df = jobs.stream_fused_facts(spark, str(data_dir), batch_bytes=1)
    assert_tables_equal(result_df, tiny_sql.result("stream_fused_facts"))
    assert (live_facts.read_context.call_count, live_facts.fuse.call_count) == (1, 3)


def test_merge_log_keeps_two_versions_per_partition_and_replay_is_idempotent(
    spark, tmp_path
):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    merge_log = BatchMergeLog(Store(spark, tmp_path).table("sums", "day"), sum_by_day)
    updated_day = date(2020, 1, 1)
    unchanged_day = date(2020, 1, 2)
    batches = [
        [(updated_day, 1), (unchanged_day, 5), (None, 7)],
        [(updated_day, 2)],
        [],
        [(updated_day, 4), (None, 1)],
    ]
    for batch_id in (0, 0, 1, 2, 3, 3):
        batch_df = create_local_df(spark, batches[batch_id], "day date, n bigint")
        assert set(merge_log.record(batch_df, batch_id)) == {
            (day,) for day, _ in batches[batch_id]
        }
    merged_df = merge_log.read(
        batch_df.schema, [(updated_day,), (unchanged_day,), (None,)]
    )
    assert sorted(collect_rows(merged_df), key=lambda row: row[1]) == [
        (unchanged_day, 5),
        (updated_day, 7),
        (None, 8),
    ]
    assert len(list(tmp_path.glob(f"sums.merged/day={updated_day}/side=*"))) == 2


def test_merge_log_rejects_table_with_existing_per_batch_log(spark, tmp_path):
    (tmp_path / "sums.log").mkdir()
    with pytest.raises(ValueError, match="new folder"):
        BatchMergeLog(Store(spark, tmp_path).table("sums", "day"))


def test_late_prediction_updates_its_sliding_windows(spark, tmp_path):
    schema = "id int, ts timestamp, x int, y int, preds double"
    input_dir = str(tmp_path / "in")

    def ingest_and_summarize(*predictions):
        rows = [
            (prediction_id, utc(time), 1, 1, preds)
            for prediction_id, time, preds in predictions
        ]
        create_local_df(spark, rows, schema).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        summary_df = maintain_sliding_summary(
            stream_df, Store(spark, tmp_path / "out"), order="id"
        )
        return {
            start: (n_hours, preds)
            for start, _, _, n_hours, preds in collect_rows(summary_df)
        }

    def make_windows(first_day, n_days, summary):
        return {utc(first_day) + timedelta(days=n): summary for n in range(n_days)}

    actual = ingest_and_summarize(
        (5, "2019-11-01 00:00", 10.0), (6, "2019-11-07 23:00", 30.0)
    )
    assert actual == (
        make_windows("2019-10-26", 6, (1, 10))
        | make_windows("2019-11-01", 1, (2, 20))
        | make_windows("2019-11-02", 6, (1, 30))
    )
    actual = ingest_and_summarize(
        (4, "2019-11-01 00:00", 2.0), (4, "2019-11-01 00:00", 2.0)
    )
    assert actual == (
        make_windows("2019-10-26", 6, (1, 2))
        | make_windows("2019-11-01", 1, (2, 16))
        | make_windows("2019-11-02", 6, (1, 30))
    )


def test_deduplication_looks_up_only_late_reports_and_evicts_old_state(
    spark, tmp_path, caplog
):
    def to_epoch_seconds(hour):
        return int(utc("2020-10-31 08:00").timestamp()) + 3600 * hour

    polls = [(0, 1), (1, 2, 9, 9), (9, 10), (10, 2, 3)]
    for hours in polls:
        poll = {"record_id": 1, "file_name": "202010312000.parquet", "sensor_id": 1}
        append_raw_file(
            tmp_path,
            "sensor_snapshots",
            [poll | {"last_seen": to_epoch_seconds(h)} for h in hours],
        )
    for index, file in enumerate(sorted(tmp_path.glob("*/*.parquet"))):
        os.utime(file, (to_epoch_seconds(index), to_epoch_seconds(index)))
    caplog.set_level("INFO", "sensorgrid")
    result_df = jobs.stream_timely_reports(
        spark, str(tmp_path), str(tmp_path / "out"), batch_bytes=1
    )
    epoch_seconds = sorted(
        ts.timestamp() for (ts,) in collect_rows(result_df.select("last_seen"))
    )
    assert epoch_seconds == [to_epoch_seconds(hour) for hour in (0, 1, 2, 3, 9, 10)]
    batch_metrics = [
        tuple(r.figures.values()) for r in caplog.records if r.name == "sensorgrid"
    ]
    assert batch_metrics[:4] == [(0, 2), (2, 0), (1, 0), (0, 2)]
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/out/timely_reports.progress"
    )
    assert state_df.count() == 2


def test_report_backlog_is_partitioned_by_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("sensorgrid.streaming.polls._TASK_REPORTS", 50)
    last_seen = int(utc("2020-10-31 08:00").timestamp())
    poll = {"file_name": "202010312000.parquet", "last_seen": last_seen}
    records = [
        poll | {"record_id": record_id, "sensor_id": record_id % 800}
        for record_id in range(1000)
    ]
    append_raw_file(tmp_path, "sensor_snapshots", records)
    result_df = jobs.stream_timely_reports(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(
        sensor_id for (sensor_id,) in collect_rows(result_df.select("sensor_id"))
    ) == list(range(800))
    output_files = (tmp_path / "out" / "timely_reports").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in output_files) < 75
