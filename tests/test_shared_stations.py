"""Verify that the first scoring run parses station sources once for both the model and the grid."""

from unittest.mock import Mock

import pytest

from sensorgrid import Dates
from sensorgrid.operators.nearest import KILOMETRES
from sensorgrid.plans.facts.stations import Network, Stations
from sensorgrid.plans.siting import network
from sensorgrid.runtime import create_local_df
from sensorgrid.sources.schemas import RAW_SCHEMAS
from sensorgrid.streaming import weekly_maps
from tests.support import assert_tables_equal, utc

REPORT_SCHEMA = (
    "site string, ts timestamp, level int, local_date date, lat double, lon double"
)
EARLY = utc("2020-01-01 20:00")
LATE = utc("2020-01-09 20:00")


def test_network_from_stored_reports_matches_network_from_source(spark):
    rows = [("open", EARLY, 1, 1.0), ("open", LATE, 2, 1.0), ("closed", EARLY, 3, 5.0)]
    rows = [(site, ts, level, ts.date(), lat, 1.0) for site, ts, level, lat in rows]
    network_args = (
        create_local_df(spark, rows, REPORT_SCHEMA),
        "site",
        ["level"],
        KILOMETRES,
    )
    derived = Network.of(*network_args, True).on_any_day(Dates(LATE.date()))
    direct = Network.of(*network_args, False, Dates(LATE.date()))
    points = [(LATE, 1.5, 1.0), (LATE, 4.0, 1.0), (EARLY, 1.5, 1.0)]
    points = create_local_df(spark, points, "ts timestamp, lat double, lon double")
    assert_tables_equal(
        *(net.values_at(net.search.nearest(points)) for net in (derived, direct))
    )


@pytest.mark.parametrize(
    ("module", "job"),
    [
        (network, "predict_grid"),
        (weekly_maps, "stream_weekly_maps"),
    ],
)
def test_model_and_static_features_share_stations(
    spark, tmp_path, monkeypatch, module, job
):
    archive_df = spark.createDataFrame([], RAW_SCHEMAS["sensor_readings"]).limit(0)
    archive_df.write.parquet(str(tmp_path / "sensor_readings.parquet"))
    monkeypatch.setattr(Stations, "read", Mock())
    monkeypatch.setattr(module, "production_model", Mock())
    monkeypatch.setattr(
        module, "stored_static_features", Mock(side_effect=InterruptedError)
    )
    with pytest.raises(InterruptedError):
        getattr(module, job)(spark, str(tmp_path))
    Stations.read.assert_called_once()
    for step in (module.production_model, module.stored_static_features):
        assert step.call_args.args[-1] is Stations.read.return_value
