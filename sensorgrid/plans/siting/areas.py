"""Rank communities by their need for sensors, using the published map data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from sensorgrid.functions.numbers import round_float_noise
from sensorgrid.operators.polygons import join_containing_features
from sensorgrid.operators.ranking import running_total
from sensorgrid.operators.shaping import union_all
from sensorgrid.plans.ingest.registry import (
    REGISTRY_TABLE,
    consolidate_registry,
    first_record_per_sensor_day,
    find_latest_registry_date,
)
from sensorgrid.plans.siting.network import (
    CELL_SUMMARY_TABLE,
    LIVE_PREFIX,
    SUMMARY_SCHEMA,
    score_live_facts,
)
from sensorgrid.plans.siting.placement import score_cells
from sensorgrid.runtime import run_in_parallel, create_empty_df, log_metrics
from sensorgrid.scope import STUDY_REGION, Box, Dates, Region
from sensorgrid.sources.store import Store, read_latest_partition
from sensorgrid.sources.tables import read_raw_table

_REGISTRY_SCHEMA = (
    "record_id bigint, sensor_id bigint, local_date date, lat double, lon double"
)
_COUNT_COLUMNS = ("n_cells", "n_sensors", "n_emitters")
_MEAN_COLUMNS = ("preds", "robust_lonely", "score")


def area_ranking(
    summary: DataFrame,
    sensors: DataFrame,
    emitters: DataFrame,
    shapes: DataFrame,
    box: Box,
) -> DataFrame:
    """Rank the areas that contain a cell by mean cell score, with sensor and emitter counts.

    Cells, sensors and emitters are aggregated to one row per position, so a single spatial join
    covers all three.
    """
    cells = score_cells(summary, box).join(summary.drop("lat", "lon"), ["x", "y"])
    sources = zip(
        _COUNT_COLUMNS, (cells, sensors, emitters), (_MEAN_COLUMNS, (), ()), strict=True
    )
    points = union_all(
        *(
            df.select("lat", "lon", *measures, lit(1).alias(count_name))
            for count_name, df, measures in sources
        )
    )
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in (*_COUNT_COLUMNS, *_MEAN_COLUMNS)
    ]
    positions = points.where(box.holds()).groupBy("lat", "lon").agg(*sums)
    areas = (
        join_containing_features(positions, shapes)
        .groupBy("feature_id", "area_name")
        .agg(*sums)
    )
    means = {name: col(name) / col("n_cells") for name in _MEAN_COLUMNS}
    areas = (
        areas.where("n_cells > 0")
        .withColumns(means)
        .withColumn("score", round_float_noise("score"))
    )
    ranked = running_total(areas, [desc("score"), "feature_id"])
    return ranked.select(*areas.columns, col("running").cast("int").alias("area_rank"))


def rank_areas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    fallbacks: Sequence[str] = (),
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Rank map areas by their need for sensors, with counts of sensors and known emitters.

    The live summary and the latest registry partition as of `run_date` are each read from the
    first location that has them: `out_dir`, then `fallbacks`. An input missing from every location
    is logged and built in `out_dir`.
    """
    stores = [Store(spark, root) for root in (out_dir, *fallbacks)]
    roots = [store.root for store in stores]

    def load_or_build_summary() -> DataFrame:
        if store := next(
            (
                store
                for store in stores
                if store.current(LIVE_PREFIX + CELL_SUMMARY_TABLE)
            ),
            None,
        ):
            return store.load(LIVE_PREFIX + CELL_SUMMARY_TABLE, SUMMARY_SCHEMA, "csv")
        log_metrics("no published summary", locations=roots)
        dates = Dates(last=run_date)
        return score_live_facts(spark, data_dir, out_dir, dates=dates, region=region)

    def load_or_build_registry() -> DataFrame:
        tables = [store.table(REGISTRY_TABLE, "local_date") for store in stores]
        try:
            return read_latest_partition(tables, _REGISTRY_SCHEMA, run_date or date.max)
        except FileNotFoundError:
            log_metrics("no stored registry", locations=roots)
        day = find_latest_registry_date(
            read_raw_table(spark, data_dir, "sensor_snapshots"), region, run_date
        )
        if day is None:
            return create_empty_df(spark, _REGISTRY_SCHEMA)
        return consolidate_registry(
            spark, data_dir, out_dir, dates=Dates(day, day), region=region
        )

    summary, registry = run_in_parallel(
        spark, load_or_build_summary, load_or_build_registry
    )
    emitters, shapes = (
        read_raw_table(spark, data_dir, name) for name in ("emitters", "area_shapes")
    )
    return area_ranking(
        summary, first_record_per_sensor_day(registry), emitters, shapes, region.box
    )
