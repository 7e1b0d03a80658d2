"""Map layers: existing sensors, known emitters and a heatmap of the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, log

from sensorgrid.functions.geo import is_valid_position
from sensorgrid.functions.numbers import is_finite
from sensorgrid.functions.text import composite_id
from sensorgrid.operators.shaping import conform_to_schema, union_all
from sensorgrid.plans.ingest.registry import (
    first_record_per_sensor_day,
    find_latest_registry_date,
    read_recent_polls,
    build_registry_records,
)
from sensorgrid.plans.siting.summary import read_weekly_summary
from sensorgrid.runtime import run_in_parallel, log_metrics
from sensorgrid.scope import STUDY_REGION, Box, Dates, Region
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_table

MAP_LAYERS_TABLE = "map_layers"
MARKER_SCHEMA = """
    layer string, marker_id string, lat double, lon double, name string, street string,
    city string, weight double"""

# Minimum annual particulate emissions for a facility to be shown, and to be flagged as major.
SHOWN_PM, MAJOR_PM = 0.1, 1.0


def read_latest_sensors(data_dir: str, store: Store, region: Region) -> DataFrame:
    """Return one record per sensor for the latest registry date."""
    snapshots = read_recent_polls(data_dir, store, region)
    latest_date = find_latest_registry_date(snapshots, region)
    return first_record_per_sensor_day(
        build_registry_records(snapshots, region, Dates(latest_date, latest_date))
    )


def build_map_markers(
    sensors: DataFrame, emitters: DataFrame, summary: DataFrame, box: Box
) -> DataFrame:
    """Build the three map layers within `box`. Heat weight is log(preds), or null if preds <= 0."""
    heatmap = summary.withColumns(
        {"marker_id": composite_id("x", "y"), "weight": log("preds")}
    )
    layers = {
        "sensor": (sensors, {"sensor_id": "marker_id", "sensor_name": "name"}),
        "emitter": (
            emitters,
            {"emitter_id": "marker_id", "facility_name": "name", "pm": "weight"},
        ),
        "heat": (heatmap, {}),
    }
    conformed_layers = [
        conform_to_schema(
            df.where(box.holds()), MARKER_SCHEMA, renames, {"layer": layer}
        )
        for layer, (df, renames) in layers.items()
    ]
    return union_all(*conformed_layers)


def map_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fmt: str = "parquet",
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Publish the sensor, emitter and heatmap layers as JSON; `fmt` is the emitter input format."""
    store = Store(spark, out_dir)
    sensors, summary = run_in_parallel(
        spark,
        lambda: read_latest_sensors(data_dir, store, region),
        lambda: read_weekly_summary(spark, data_dir, region, store),
    )
    emitters = read_raw_table(spark, data_dir, "emitters", fmt)
    layers = build_map_markers(sensors, emitters, summary, region.box)
    return store.publish(MAP_LAYERS_TABLE, layers, "json")


def major_emitters(
    spark: SparkSession, data_dir: str, *, fmt: str = "parquet"
) -> DataFrame:
    """Return facilities with a valid position that emit at least `SHOWN_PM`, flagging major ones."""
    emitters = read_raw_table(spark, data_dir, "emitters", fmt)
    filtered = emitters.where(
        is_valid_position() & is_finite("pm") & (col("pm") >= SHOWN_PM)
    )
    filtered = filtered.withColumn("is_major", col("pm") >= MAJOR_PM)
    counts = filtered.agg(
        count("*").alias("shown"), count_if("is_major").alias("major")
    ).first()
    log_metrics("emitters", **counts.asDict())
    return filtered.select(
        "emitter_id", "facility_name", "lat", "lon", "pm", "is_major"
    )
