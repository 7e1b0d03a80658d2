"""Tests for the daily pipeline: fact ingestion, training, grid scoring and site recommendations."""

import hashlib
import json
import math
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from sensorgrid import Box, Dates, jobs
from sensorgrid.plans.siting.areas import area_ranking
from sensorgrid.runtime import create_local_df
from sensorgrid.sources.schemas import RAW_SCHEMAS
from tests.support import (
    ReferenceSql,
    assert_tables_equal,
    list_parquet_files,
    append_raw_file,
    link_tables,
    collect_rows,
)

OCTOBER = Dates(last=date(2020, 10, 31))
NOVEMBER = Dates(first=date(2020, 11, 1))
SHALLOW_DEPTH = 4


@pytest.fixture(scope="module")
def folders(tiny_dir, tmp_path_factory):
    data_dir, out_dir = (tmp_path_factory.mktemp(name) for name in ("data", "out"))
    append_raw_file(data_dir, "feed_payloads", [])
    link_tables(tiny_dir, data_dir)
    return str(data_dir), str(out_dir)


@pytest.fixture(scope="module")
def nights(spark, tiny_dir, folders):
    """Return the results of two nightly runs. The first also trains; the second loads November."""
    payloads = pq.read_table(Path(tiny_dir) / "feed_payloads.parquet")
    is_october = pc.match_substring_regex(
        payloads["body"], "2020-10-|2020-11-01T0[0-6]"
    )
    is_october = is_october.fill_null(True)
    results = []
    for dates, batch_mask in ((OCTOBER, is_october), (NOVEMBER, pc.invert(is_october))):
        append_raw_file(Path(folders[0]), "feed_payloads", payloads.filter(batch_mask))
        outputs = {
            "facts": jobs.run_daily_ingest(spark, *folders, dates=dates).toArrow()
        }
        if dates == OCTOBER:
            outputs["tested"] = jobs.retrain_from_facts(
                spark, *folders, depth=SHALLOW_DEPTH
            ).toPandas()
        results.append(
            outputs | {"summary": jobs.score_live_facts(spark, *folders).toArrow()}
        )
    return results


def test_two_incremental_runs_match_full_run(spark, tiny_sql, nights):
    first_df, second_df = (spark.createDataFrame(run["facts"]) for run in nights)
    assert_tables_equal(first_df.union(second_df), tiny_sql.result("run_daily_ingest"))


def test_rerun_skips_parsing_and_preserves_other_partitions(spark, folders, nights):
    files_before = list_parquet_files(folders[1])
    rerun_df = jobs.run_daily_ingest(spark, *folders, dates=NOVEMBER)
    assert_tables_equal(rerun_df, nights[1]["facts"])
    changed_files = [
        file
        for file in files_before ^ list_parquet_files(folders[1])
        if "address_book" not in str(file)
    ]
    assert {file.parent.name for file in changed_files} == {"local_date=2020-11-01"}


def test_daily_job_can_use_stored_addresses(spark, folders, nights):
    facts_df = jobs.fuse_daily_facts(
        spark, *folders, dates=NOVEMBER, stored_addresses=True
    )
    columns = ["sensor_id", "ts", "city"]
    assert_tables_equal(facts_df.select(columns), nights[1]["facts"].select(columns))


def test_query_facts_is_read_only_and_prunes_partitions(
    spark, tiny_sql, folders, nights
):
    files_before = list_parquet_files(folders[1])
    assert_tables_equal(
        jobs.query_facts(spark, *folders), tiny_sql.result("query_facts")
    )
    for grain in ("daily", "monthly"):
        facts_df = jobs.query_facts(
            spark, *folders, grain=grain, dates=NOVEMBER, all_columns=True
        )
        assert {Path(file).parent.name for file in facts_df.inputFiles()} == {
            "local_date=2020-11-01"
        }
        assert "um0_3" in facts_df.columns
    assert list_parquet_files(folders[1]) == files_before


def test_retrained_model_is_evaluated_on_20_percent_holdout(tiny_sql, nights):
    def is_test(row):
        key = f"{row['sensor_id']}:{int(row['ts'].timestamp())}"
        return int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 10 >= 8

    sql = "SELECT * FROM facts_training_table WHERE month_start = DATE '2020-10-01'"
    rows = tiny_sql.query(sql).to_pylist()
    holdout = nights[0]["tested"]
    expected = [(row["sensor_id"], row["um2_5"]) for row in rows if is_test(row)]
    assert expected and sorted(zip(holdout.sensor_id, holdout.actual)) == sorted(
        expected
    )
    train_labels = [row["um2_5"] for row in rows if not is_test(row)]
    assert holdout.predicted.between(min(train_labels), max(train_labels)).all()
    mae = (holdout.actual - holdout.predicted).abs().mean()
    assert mae < (holdout.actual - np.mean(train_labels)).abs().mean()


def test_new_feeds_update_summary_to_cover_all_facts(tiny_dir, nights):
    reference = ReferenceSql(tiny_dir)
    reference.redefine(
        "clean_readings",
        """SELECT *, 0 AS entry_id,
            floor(6378137 * (radians(lon) - radians(-122.683496)) / 500)::INT AS x,
            floor(6378137 * (asinh(tan(radians(lat))) - asinh(tan(radians(37.2781261)))) / 500)::INT
                AS y
        FROM fuse_daily_facts""",
    )
    reference.redefine("newest_day_hours", "SELECT DISTINCT ts FROM scoring_readings")
    expected = reference.query(
        """SELECT x, y, count(*) AS n_hours, avg(coalesce(n_neighbors, 0)) AS n_neighbors
        FROM scoring_features LEFT JOIN neighbor_vectors USING (ts, x, y) GROUP BY x, y"""
    )
    first_summary, second_summary = (run["summary"] for run in nights)
    assert_tables_equal(second_summary.select(expected.column_names), expected)
    assert (
        0 < first_summary["n_hours"][0].as_py() < second_summary["n_hours"][0].as_py()
    )
    assert pc.mean(first_summary["preds"]) != pc.mean(second_summary["preds"])


def test_scoring_lags_run_date_by_two_days_and_skips_scored_hours(
    spark, folders, nights, reported
):
    summary_df = jobs.score_live_facts(spark, *folders, run_date=date(2020, 11, 3))
    assert reported("scoring") == {"new_hours": 0}
    assert_tables_equal(summary_df, nights[1]["summary"])


def test_rank_areas_falls_back_to_first_path_with_data(
    spark, folders, nights, tmp_path
):
    areas = jobs.rank_areas(
        spark, folders[0], str(tmp_path), fallbacks=[folders[1]]
    ).toPandas()
    areas = areas.sort_values("area_rank")
    assert areas.area_rank.tolist() == list(
        range(1, len(areas) + 1)
    ) and not list_parquet_files(tmp_path)
    assert areas.score.is_monotonic_decreasing and areas.n_sensors.sum() > 0


def test_live_recommendations_use_live_summary_and_ignore_archive_output(
    spark, tiny_sql, folders, nights
):
    areas = jobs.rank_areas(spark, *folders).toArrow()
    jobs.predict_grid(spark, *folders, dates=Dates(first=date(2019, 11, 5)))
    assert_tables_equal(jobs.rank_areas(spark, *folders), areas)

    recommendations_df = jobs.publish_live_advice(spark, *folders, dates=NOVEMBER)
    sql = "SELECT request_id, place AS pick, n_candidates, q FROM ranked_candidates WHERE pick <= q"
    expected = tiny_sql.query(sql)
    assert_tables_equal(
        recommendations_df["request_id", "pick", "n_candidates"],
        expected.drop_columns("q"),
    )
    sites = (
        recommendations_df.toPandas().merge(expected.to_pandas()).sort_values("pick")
    )
    assert sites.spacing.isna().equals(sites.n_candidates <= sites.q)
    cells = sites.merge(nights[1]["summary"].to_pandas(), on=["x", "y"])
    np.testing.assert_allclose(cells.preds_x, cells.preds_y)
    for _, request_sites in sites.dropna(subset="spacing").groupby("request_id"):
        coords = list(zip(request_sites.lat, request_sites.lon))
        assert (
            request_sites.spacing.iloc[0] == 0.02
            and request_sites.spacing.is_monotonic_decreasing
        )
        for i, spacing in enumerate(request_sites.spacing):
            assert all(
                math.dist(coords[i], previous) >= spacing for previous in coords[:i]
            )


def test_area_ranking_counts_overlaps_in_each_area_and_drops_areas_without_cells(spark):
    def make_rectangle(west, east):
        ring = [[west, 0], [east, 0], [east, 2], [west, 2], [west, 0]]
        return json.dumps({"type": "Polygon", "coordinates": [ring]})

    def make_points_df(*lons):
        return create_local_df(
            spark, [(1.0, lon) for lon in lons], "lat double, lon double"
        )

    shapes = [
        (1, "both", make_rectangle(0, 4)),
        (2, None, make_rectangle(2, 4)),
        (3, "no cell", make_rectangle(5, 6)),
    ]
    cells = [(0, 0, 1.0, 1.0, 10.0, 0.0), (1, 0, 1.0, 3.0, 30.0, 4.0)]
    schema = "x int, y int, lat double, lon double, preds double, robust_lonely double"
    ranking_df = area_ranking(
        create_local_df(spark, cells, schema),
        make_points_df(3.0, 3.0, 2.0, 5.5),
        make_points_df(0.5),
        create_local_df(spark, shapes, RAW_SCHEMAS["area_shapes"]),
        Box(0, 9, 0, 9),
    )
    assert sorted(collect_rows(ranking_df)) == [
        (1, "both", 2, 3, 1, 20.0, 2.0, 0.5, 2),
        (2, None, 1, 2, 0, 30.0, 4.0, 0.8, 1),
    ]
