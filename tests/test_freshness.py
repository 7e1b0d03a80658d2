"""Tests that late-arriving deliveries are reported only for the date partitions they affect."""

import json
import os
from datetime import date

from sensorgrid import STUDY_REGION, Dates, jobs
from sensorgrid.operators.shaping import conform_to_schema
from sensorgrid.plans.facts.freshness import newer_deliveries
from sensorgrid.plans.facts.live import daily_table
from sensorgrid.runtime import create_local_df
from sensorgrid.sources.schemas import FACT_SCHEMA
from sensorgrid.sources.store import Store
from tests.support import list_parquet_files, append_raw_file, link_tables, collect_rows

DAYS = date(2020, 3, 1), date(2020, 3, 2)


def test_only_files_newer_than_partition_make_it_stale(
    spark, tiny_dir, tmp_path, reported
):
    def write_facts(*days):
        dates_df = create_local_df(spark, [(day,) for day in days], "local_date date")
        table.overwrite(conform_to_schema(dates_df, FACT_SCHEMA))

    def append_payload(fetch_id, *days):
        # Synthetic response with two entries per day.
        feeds = [
            {"created_at": f"{day}T2{hour}:00:00Z"} for day in days for hour in (0, 1)
        ]
        payload = {
            "fetch_id": fetch_id,
            "sensor_id": 1,
            "channel": "secondary",
            "http_status": 200,
        }
        append_raw_file(
            data_dir,
            "feed_payloads",
            [payload | {"body": json.dumps({"feeds": feeds})}],
        )

    def count_late(dates=Dates()):
        late_df = newer_deliveries(str(data_dir), table, STUDY_REGION, dates)
        return {day: (source, n) for day, source, n, _ in collect_rows(late_df)}

    data_dir = tmp_path / "data"
    table = daily_table(Store(spark, tmp_path / "out"))
    append_payload(1, *DAYS)
    append_raw_file(data_dir, "weather_lines", [])
    (old_file,) = list_parquet_files(data_dir / "weather_lines.parquet")
    # Deliberately corrupt the old file so that any read fails.
    old_file.write_bytes(b"not a table")
    os.utime(old_file, (1, 1))
    link_tables(tiny_dir, data_dir)
    assert count_late() == {}
    write_facts(*DAYS)
    assert count_late() == {}

    append_payload(2, *DAYS)
    write_facts(DAYS[0])
    append_payload(3, DAYS[1])
    assert (
        count_late() == {DAYS[1]: ("feed_payloads", 2)}
        and count_late(Dates(last=DAYS[0])) == {}
    )
    jobs.curate_monthly_facts(spark, str(data_dir), str(tmp_path / "out"))
    assert reported("outdated facts") == {"newer_deliveries": {"2020-03-02": 2}}
