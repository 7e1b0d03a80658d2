"""Test that a date-filtered network drops out-of-range reports but retains every station."""

from datetime import timedelta

import pytest

from sensorgrid import Dates
from sensorgrid.operators.nearest import KILOMETRES
from sensorgrid.plans.facts.stations import Network
from sensorgrid.runtime import create_local_df
from tests.support import collect_rows, utc

TIMES = [utc("2020-01-01 20:00") + timedelta(day) for day in range(50)]
REPORT_SCHEMA = (
    "site string, ts timestamp, level int, local_date date, lat double, lon double"
)


@pytest.mark.parametrize(
    ("reports_on", "level"), [(Dates(TIMES[-1].date()), 49), (None, None)]
)
def test_out_of_range_reports_retain_only_station_location(spark, reports_on, level):
    rows = [("open", ts, n, ts.date(), 1.0, 1.0) for n, ts in enumerate(TIMES)]
    rows += [("closed", ts, 7, ts.date(), 5.0, 5.0) for ts in TIMES[:20]]
    reports = create_local_df(spark, rows, REPORT_SCHEMA)
    network = Network.of(reports, "site", ["level"], KILOMETRES, False, reports_on)
    assert network.reports.n_rows == 2 + (level is not None)

    points = [(TIMES[-1], 1.5, 1.0), (TIMES[-1], 4.0, 5.0)]
    points = create_local_df(spark, points, "ts timestamp, lat double, lon double")
    actual = network.values_at(network.search.nearest(points)).select(
        "lat", "site", "level"
    )
    assert sorted(collect_rows(actual)) == [(1.5, "open", level), (4.0, "closed", None)]
