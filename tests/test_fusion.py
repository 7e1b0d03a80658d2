"""Tests that nearest stations for live readings are resolved per sensor-day, not per reading."""

from sensorgrid.operators.keyed import Dimension
from sensorgrid.operators.nearest import KILOMETRES
from sensorgrid.operators.shaping import conform_to_schema
from sensorgrid.plans.facts import live
from sensorgrid.plans.facts.stations import Network, Stations
from sensorgrid.runtime import create_local_df
from sensorgrid.sources.schemas import FACT_SCHEMA
from tests.support import get_physical_plan, collect_rows, utc

NOON = utc("2020-01-01 20:00")


def test_joins_outdoor_readings_to_stations_without_python_udfs(spark):
    def make_facts_df(schema, *rows):
        dated_rows = [(NOON, NOON.date(), 1.0, *row) for row in rows]
        schema = f"ts timestamp, local_date date, lon double, {schema}"
        return conform_to_schema(
            create_local_df(spark, dated_rows, schema), FACT_SCHEMA
        )

    def make_network(key_col, value_col, fields):
        reports_df = make_facts_df(
            f"{key_col} string, lat double, {value_col} double",
            ("1", 1, 10),
            ("2", 5, 20),
        )
        return Network.of(reports_df, key_col, fields, KILOMETRES, per_day=True)

    stations = Stations(
        make_network("wban_number", "wind_speed", live.WIND_FIELDS),
        make_network("site", "monitor_pm25", live.MONITOR_FIELDS),
    )
    sensor_rows = (
        (1, "outside", 1.5),
        (2, "outside", 4.0),
        (3, "outside", None),
        (4, "inside", 1.5),
    )
    sensors_df = make_facts_df(
        "sensor_id int, device_loc_typ string, lat double", *sensor_rows
    )
    registry = live.Registry(
        Dimension.of(
            sensors_df.select(
                "sensor_id", "local_date", *live.SENSOR_FIELDS, *live.ADDRESS_COLUMNS
            )
        ),
        sensors_df.select(*live.FACT_KEY, "local_date", *live.FLAGS),
    )
    readings_df = make_facts_df(
        "sensor_id int", *[(sensor_id,) for sensor_id in range(1, 6)]
    )
    readings_df = readings_df.select(*live.FACT_KEY, "local_date", *live.MEASURES)
    facts_df = live.fuse(readings_df, registry, stations)
    assert "Python" not in get_physical_plan(facts_df)
    actual = sorted(
        collect_rows(facts_df.select("sensor_id", "wind_speed", "monitor_pm25"))
    )
    assert actual == [(1, 10, 10), (2, 20, 20), (3, None, None)]
