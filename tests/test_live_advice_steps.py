"""Verify that the daily production run does not repeat parsing or data fusion."""

from datetime import date
from unittest.mock import Mock

import pytest

from sensorgrid import ALL_DATES, STUDY_REGION, Dates
from sensorgrid.operators.shaping import conform_to_schema
from sensorgrid.plans.facts import live
from sensorgrid.plans.facts.stations import Stations
from sensorgrid.plans.siting import network
from sensorgrid.runtime import create_local_df
from sensorgrid.sources.schemas import RAW_SCHEMAS
from sensorgrid.sources.store import Store
from tests.support import utc


def test_ingest_runs_first_and_model_and_grid_share_stations(
    spark, tmp_path, monkeypatch
):
    steps = Mock(**{"stored_static_features.side_effect": InterruptedError})
    expected_order = ["run_daily_ingest", "fuse_absent_dates", "stored_static_features"]
    for name in expected_order:
        monkeypatch.setattr(network, name, getattr(steps, name))
    monkeypatch.setattr(network, "production_model", Mock())
    monkeypatch.setattr(Stations, "read", Mock())
    with pytest.raises(InterruptedError):
        network.publish_live_advice(spark, str(tmp_path))
    assert [name for name, *_ in steps.mock_calls] == expected_order
    Stations.read.assert_called_once()
    for step in (network.production_model, network.stored_static_features):
        step.assert_called_once()
        assert step.call_args.args[-1] is Stations.read.return_value


def test_backfill_skips_dates_without_polls(spark, tmp_path, monkeypatch):
    unpolled_date, stored_date, polled_date = days = [
        date(2020, 1, day) for day in (1, 2, 3)
    ]
    poll = (
        1,
        "202001032000.parquet",
        7,
        37.8,
        -122.2,
        int(utc("2020-01-03 19:59").timestamp()),
    )
    schema = "record_id long, file_name string, sensor_id long, lat double, lon double"
    polls_df = create_local_df(spark, [poll], f"{schema}, last_seen long")
    polls_df = conform_to_schema(polls_df, RAW_SCHEMAS["sensor_snapshots"])
    polls_df.write.parquet(str(tmp_path / "sensor_snapshots.parquet"))
    monkeypatch.setattr(
        live, "daily_table", lambda _: Mock(dates=lambda: [stored_date])
    )
    monkeypatch.setattr(live, "landed_entries", lambda *_: Mock(dates=lambda: days))
    monkeypatch.setattr(live, "read_facts", Mock())
    live.fuse_absent_dates(str(tmp_path), Store(spark), STUDY_REGION, ALL_DATES)
    (backfilled_dates,) = [call.args[-1] for call in live.read_facts.call_args_list]
    assert (
        backfilled_dates == Dates(polled_date, polled_date)
        and unpolled_date not in backfilled_dates
    )
