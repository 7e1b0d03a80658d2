"""Tests for the query plan properties that jobs need to scale to large and skewed data."""

import re
from datetime import date

import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5, repeat, timestamp_seconds, when

from sensorgrid import STUDY_REGION, Dates, jobs
from sensorgrid.operators.keyed import Dimension, join_lookup
from sensorgrid.operators.sampling import sample_exact_n
from sensorgrid.operators.selection import VIEW_KEY, prune_candidates
from sensorgrid.plans.features.scoring import ScoringHours, get_latest_archive_hours
from sensorgrid.plans.ingest.feeds import parse_live_readings, read_readings
from sensorgrid.plans.ingest.monitors import monitor_steps
from sensorgrid.plans.ingest.weather import read_wind
from sensorgrid.runtime import BROADCAST_SETTING
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_table
from tests.support import (
    assert_tables_equal,
    temporary_conf,
    append_raw_file,
    link_tables,
    get_physical_plan,
    utc,
)

ONE_DAY = {"dates": Dates(date(2020, 11, 1), date(2020, 11, 1))}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with temporary_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_clean_readings_pushes_down_filters_and_shuffles_once(spark, tiny_dir):
    plan = get_physical_plan(jobs.clean_readings(spark, tiny_dir))
    assert (
        "EqualTo(device_loc_typ,outside)" in plan
        and "GreaterThan(lat,37.2781261)" in plan
    )
    assert "rssi" not in plan and count_shuffles(plan) == 1


def test_query_readings_prunes_date_partitions(spark, tiny_dir):
    plan = get_physical_plan(jobs.query_readings(spark, tiny_dir))
    assert re.search(r"PartitionFilters: \[[^]]*local_date#\d+ >= 2019-10-30", plan)
    assert count_shuffles(plan) == 0


def test_multi_split_feeds_are_parsed_once_and_merged_in_one_shuffle(spark, tiny_dir):
    with temporary_conf(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        plan = get_physical_plan(
            parse_live_readings(read_raw_table(spark, tiny_dir, "feed_payloads"), "UTC")
        )
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert count_shuffles(plan) == 1 and "Join" not in plan


def test_single_day_filter_is_pushed_down_to_every_source(spark, tiny_dir, tmp_path):
    day = Dates(*[date(2020, 11, 1)] * 2)
    store = Store(spark, tmp_path)
    zone = STUDY_REGION.zone
    feeds_df = read_readings(tiny_dir, store, zone, day)
    for parsed_df in (feeds_df, read_wind(spark, tiny_dir, STUDY_REGION, day, store)):
        input_files = [
            file for file in parsed_df.inputFiles() if "station_lines" not in file
        ]
        assert input_files and all(
            "local_date=2020-11-01" in file for file in input_files
        )
    steps_df = monitor_steps(
        read_raw_table(spark, tiny_dir, "monitor_records"), zone, day
    )
    assert "GreaterThanOrEqual(utc,2020-11-01" in get_physical_plan(steps_df)
    hours = get_latest_archive_hours(spark, tiny_dir, STUDY_REGION, 1)
    assert "GreaterThanOrEqual(created_at,2019-11-05" in get_physical_plan(
        hours.readings()
    )


def test_latest_hours_lookup_avoids_full_scan(spark):
    def read_source(dates):
        requested_ranges.append(dates)
        hours_df = spark.range(24 * 900).select(
            timestamp_seconds(col("id") * 3600).alias("ts")
        )
        return hours_df.where(dates.hold_instant("ts", "UTC"))

    requested_ranges = []
    date_bounds = Dates(date(1970, 1, 1), date(1972, 7, 1))
    actual = ScoringHours(read_source, "UTC").latest(168, date_bounds)
    assert actual.seconds == [3600 * hour for hour in range(24 * 893, 24 * 900)]
    assert min(dates.first for dates in requested_ranges) > date(1972, 5, 1)


def test_latest_hours_lookup_skips_older_files(spark, tiny_dir, tmp_path):
    data_dir = tmp_path / "raw + data"
    store = Store(spark, tmp_path / "out")
    archive = pq.read_table(f"{tiny_dir}/sensor_readings.parquet")
    is_old = pc.field("created_at") < utc("2019-11-01")
    append_raw_file(data_dir, "sensor_readings", archive.filter(is_old))
    previous = get_latest_archive_hours(
        spark, str(data_dir), STUDY_REGION, 1, store=store
    )
    # Deliberately corrupt the older file so that any read of it fails.
    next(data_dir.glob("*/*.parquet")).write_bytes(b"unreadable")
    append_raw_file(data_dir, "sensor_readings", archive.filter(~is_old))
    actual = get_latest_archive_hours(
        spark, str(data_dir), STUDY_REGION, 1, store=store
    )
    expected = get_latest_archive_hours(spark, tiny_dir, STUDY_REGION, 1)
    assert previous.seconds < actual.seconds == expected.seconds
    assert actual.readings().count() == expected.readings().count()


@pytest.mark.parametrize(
    ("job", "table", "is_old", "options"),
    [
        (
            "interpolate_monitors",
            "monitor_records",
            pc.field("utc") < utc("2020-01-01"),
            ONE_DAY,
        ),
        ("refresh_addresses", "addresses", pc.field("lat") < 91, ONE_DAY),
        ("map_layers", "sensor_snapshots", pc.field("file_name") < "202011010700", {}),
    ],
)
def test_rerun_skips_older_files(
    spark, tiny_dir, tmp_path, job, table, is_old, options
):
    def run_job():
        return getattr(jobs, job)(
            spark, str(data_dir), str(tmp_path / "out"), **options
        ).toArrow()

    data_dir = tmp_path / "data"
    raw_table = pq.read_table(f"{tiny_dir}/{table}.parquet")
    append_raw_file(data_dir, table, raw_table.filter(is_old))
    append_raw_file(data_dir, table, raw_table.filter(~is_old))
    link_tables(tiny_dir, data_dir)
    expected = getattr(jobs, job)(spark, tiny_dir, **options).toArrow()
    assert_tables_equal(run_job(), expected)
    # Deliberately corrupt the older file so that any read of it fails.
    (data_dir / f"{table}.parquet" / "part-0.parquet").write_bytes(b"unreadable")
    assert_tables_equal(run_job(), expected)


def test_spatial_clustering_prunes_most_row_groups_for_small_bbox(spark, tmp_path):
    df = spark.range(0, 100_000, 1, 2).selectExpr(
        "1 AS day", "rand(1) AS lat", "rand(7) AS lon"
    )
    bbox_filter = (
        (pc.field("lat") > 0.3) & (pc.field("lat") < 0.35) & (pc.field("lon") < 0.05)
    )
    scan_fractions = []
    for is_clustered in (False, True):
        table = Store(spark, tmp_path).table(
            str(is_clustered), "day", by_place=is_clustered
        )
        with temporary_conf(spark, {"parquet.block.size": "16384"}):
            table.overwrite(df)
        files = list(ds.dataset(table.path).get_fragments())
        n_scanned_groups = sum(
            len(file.split_by_row_group(bbox_filter)) for file in files
        )
        scan_fractions.append(
            n_scanned_groups / sum(file.num_row_groups for file in files)
        )
    assert scan_fractions[0] > 0.9 and 0 < scan_fractions[1] < 0.15


def test_top_sites_avoids_python_udfs_and_prunes_candidates_in_wide_viewport(
    spark, tiny_dir
):
    assert not re.search(
        "Python|Arrow", get_physical_plan(jobs.top_sites(spark, tiny_dir))
    )
    cells_df = spark.range(250_000).selectExpr(
        "int(id div 500) AS x", "int(id % 500) AS y"
    )
    cells_df = cells_df.selectExpr(
        "*", "y / 1e3 AS lat", "x / 1e3 AS lon", "sin(x / 40) * y AS score"
    )
    viewport_df = spark.createDataFrame([(-90.0, -180.0, 90.0, 180.0, 2)], VIEW_KEY)
    candidates_df, counts_df = prune_candidates(
        viewport_df, Dimension.of(cells_df), lit(5000)
    )
    assert (
        5000 <= candidates_df.count() < 20_000
        and counts_df.first().n_candidates == 250_000
    )


def test_sample_exact_n_avoids_shuffle_and_limit(spark):
    sample_df = sample_exact_n(spark.range(0, 5000, 1, 4), "id", 2000, seed=1)
    assert (
        not re.search("Exchange|Limit|TakeOrdered", get_physical_plan(sample_df))
        and sample_df.count() == 2000
    )


def test_match_stations_adds_no_shuffle_and_evaluates_udf_once(spark, tiny_dir):
    plan = get_physical_plan(jobs.match_stations(spark, tiny_dir))
    assert count_shuffles(plan) == 1 and plan.count("ArrowEvalPython") == 1


def test_cell_means_fan_out_only_after_last_shuffle(spark, tiny_dir):
    plan = get_physical_plan(jobs.neighbor_vectors(spark, tiny_dir))
    assert "_target" not in plan[plan.index("Exchange") :]


def test_broadcast_uses_measured_size_instead_of_estimate(spark):
    def get_join_plan(text_length):
        lookup_df = spark.range(10).select(
            "id", repeat(lit("x"), text_length).alias("text")
        )
        return get_physical_plan(
            Dimension.of(lookup_df).attach(spark.range(99), ["id"])
        )

    with temporary_conf(spark, {BROADCAST_SETTING: "5000"}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(1000)


def test_skewed_key_is_split_when_table_is_too_large_to_broadcast(shuffling_spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    facts_df = shuffling_spark.range(0, 60_000, 1, 8).select(
        join_key, md5(col("id").cast("string"))
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    with temporary_conf(shuffling_spark, skew_conf):
        joined_df = join_lookup(facts_df, facts_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)
