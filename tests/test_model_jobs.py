"""End-to-end tests for the training and scoring jobs, from raw tables to published results."""

import json
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from sensorgrid import Dates, jobs
from sensorgrid.plans.features.training import FEATURES
from sensorgrid.plans.modelling.trees import PRODUCTION_MODEL
from sensorgrid.plans.siting.summary import get_stored_hours
from sensorgrid.sources.store import Store
from tests.support import (
    ReferenceSql,
    assert_tables_equal,
    collect_rows,
    prefetch_job_results,
    utc,
)

NOVEMBER_4 = utc("2019-11-04 08:00").timestamp()


@pytest.fixture(scope="module")
def table(tiny_sql):
    sql = (
        "SELECT t.*, ts FROM train_test_tables t JOIN training_extract USING (entry_id)"
    )
    return tiny_sql.query(sql).to_pandas()


@pytest.fixture(scope="module")
def train(table):
    return table[table.dataset == "train"]


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("out"))


@pytest.fixture(scope="module")
def forest_scores(spark, tiny_dir, out_dir):
    jobs.training_table(spark, tiny_dir, out_dir)
    jobs.train_test_tables(spark, "nowhere", out_dir)
    return jobs.train_random_forest(spark, "nowhere", out_dir).toPandas()


@pytest.fixture(scope="module")
def summary(spark, tiny_dir, out_dir, forest_scores):
    return jobs.predict_grid(spark, tiny_dir, out_dir)


@pytest.fixture(scope="module")
def studies(request, spark, tiny_dir):
    yield from prefetch_job_results(
        request, lambda job: getattr(jobs, job)(spark, tiny_dir).toPandas()
    )


def rmse(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2))


def assert_beats_mean_baseline(scores, table, train):
    test = table[table.dataset == "test"]
    assert dict(zip(scores.entry_id, scores.actual, strict=True)) == dict(
        zip(test.entry_id, test.um2_5, strict=True)
    )
    assert rmse(scores.actual, scores.predicted) < 0.8 * rmse(
        scores.actual, train.um2_5.mean()
    )


def test_forest_beats_mean_baseline_on_test_set(forest_scores, table, train):
    assert_beats_mean_baseline(forest_scores, table, train)
    assert forest_scores.predicted.between(train.um2_5.min(), train.um2_5.max()).all()


@pytest.mark.parametrize("job", ["train_boosted_trees"])
def test_boosted_trees_beat_mean_baseline_and_report_rmse(
    studies, table, train, reported, job
):
    scores = studies[job].result()
    assert_beats_mean_baseline(scores, table, train)
    assert reported("boosted trees")["rmse"] == pytest.approx(
        rmse(scores.actual, scores.predicted)
    )


def test_compare_models_uses_same_split_and_publishes_forest(
    spark, tiny_dir, tmp_path, train, forest_scores
):
    metrics = jobs.compare_models(spark, tiny_dir, str(tmp_path)).toPandas()
    metrics = metrics.set_index(["model", "dataset"])
    assert len(metrics) == 6 and (metrics.mae <= metrics.rmse).all()
    assert metrics.rmse["mean", "train"] == pytest.approx(train.um2_5.std(ddof=0))
    assert (metrics.rmse < metrics.baseline_rmse).groupby("model").sum().to_dict() == {
        "mean": 0,
        "forest": 2,
        "boosted": 2,
    }
    holdout_rmse = rmse(forest_scores.actual, forest_scores.predicted)
    assert metrics.rmse["forest", "test"] == pytest.approx(holdout_rmse)
    assert Store(spark, tmp_path).current(PRODUCTION_MODEL)


@pytest.mark.parametrize(
    ("job", "level", "width"),
    [("residual_report", "actual", 10), ("calibration_report", "predicted", 5)],
)
def test_error_reports_evaluate_stored_forest_without_raw_tables(
    spark, out_dir, forest_scores, job, level, width
):
    abs_residuals = (forest_scores.actual - forest_scores.predicted).abs()
    expected = (
        abs_residuals.groupby(forest_scores[level] // width * width).mean().to_dict()
    )
    report = getattr(jobs, job)(spark, "nowhere", out_dir).toPandas().set_index("band")
    assert report.mean_abs_residual.to_dict() == pytest.approx(expected)


@pytest.mark.parametrize("job", ["train_least_squares"])
def test_least_squares_rmse_matches_numpy(studies, train, job):
    terms = studies[job].result()
    assert terms.term.tolist() == ["intercept", *FEATURES] and set(terms.n_train) == {
        len(train)
    }
    design = np.column_stack([np.ones(len(train)), train[list(FEATURES)]])
    expected_coefs = np.linalg.lstsq(design, train.um2_5)[0]
    assert rmse(train.um2_5, design @ terms.coefficient) == pytest.approx(
        rmse(train.um2_5, design @ expected_coefs), rel=1e-5
    )


@pytest.mark.parametrize("job", ["lasso_feature_selection"])
def test_lasso_satisfies_kkt_conditions(studies, train, job):
    terms = studies[job].result()
    local_time = train.ts.dt.tz_convert("America/Los_Angeles").dt
    one_hot = np.eye(24)[local_time.hour], np.eye(7)[(local_time.dayofweek + 1) % 7]
    design = np.column_stack([np.ones(len(train)), train[list(FEATURES)], *one_hot])
    coefs = terms.coefficient.to_numpy()
    neg_gradient = design.T @ (train.um2_5 - design @ coefs) / len(train)
    tolerance = 1e-3 * (design.std(axis=0) + 1e-3)
    assert (
        abs(neg_gradient[0]) < 1e-6 and (np.abs(neg_gradient) <= 0.1 + tolerance).all()
    )
    assert (np.abs(neg_gradient - 0.1 * np.sign(coefs)) <= tolerance)[1:][
        coefs[1:] != 0
    ].all()
    assert terms.selected.tolist() == [False, *(np.abs(coefs[1:]) > 0.01)]


@pytest.mark.parametrize("job", ["fit_full_depth_forest"])
def test_full_depth_forest_reproduces_in_bag_labels(studies, table, train, job):
    scores = studies[job].result().set_index("entry_id", drop=False)
    test_scores = scores[scores.dataset == "test"]
    train_scores = scores.loc[train.entry_id]
    assert_beats_mean_baseline(test_scores, table, train)
    assert not test_scores.n_in_bag.any() and test_scores.in_bag_predicted.isna().all()
    assert 61 < train_scores.n_in_bag.mean() < 65
    unique_rows = scores.loc[
        train.entry_id[~train[list(FEATURES)].round(6).duplicated(keep=False)]
    ]
    assert unique_rows.in_bag_predicted.tolist() == pytest.approx(
        unique_rows.actual.tolist()
    )


def test_published_boosted_trees_reproduce_learning_curve(
    spark, out_dir, forest_scores, table, train
):
    def check_and_predict(node, mask):
        if "value" not in node:
            is_left = table[node["feature"]] < node["threshold"]
            return check_and_predict(node["left"], mask & is_left) + check_and_predict(
                node["right"], mask & ~is_left
            )
        leaf_residuals = residuals[mask & is_train]
        soft_thresholded = np.sign(leaf_residuals.sum()) * max(
            abs(leaf_residuals.sum()) - 2, 0
        )
        assert node["value"] == pytest.approx(
            0.1 * soft_thresholded / (len(leaf_residuals) + 3)
        )
        return mask * node["value"]

    trees_df = jobs.fit_penalised_boosting(
        spark, "nowhere", out_dir, n_rounds=4, l1=2, l2=3, start=5
    )
    residuals, is_train = table.um2_5 - 5, table.dataset == "train"
    for tree_number, tree in enumerate(trees_df.orderBy("tree").collect(), 1):
        assert tree[:4] == (tree_number, len(train), 5, 0.1)
        residuals = residuals - check_and_predict(
            json.loads(tree.nodes), table.um2_5.notna()
        )
        expected_rmse = rmse(residuals[is_train], 0), rmse(residuals[~is_train], 0)
        assert (tree.train_rmse, tree.test_rmse) == pytest.approx(expected_rmse)
    assert tree_number == 4


def test_grid_summary_covers_land_cells_with_plausible_predictions(
    summary, tiny_sql, train
):
    assert_tables_equal(
        summary.select("x", "y", "lat", "lon"), tiny_sql.result("land_cells")
    )
    cells = summary.toPandas()
    assert cells.preds.between(train.um2_5.min(), train.um2_5.max()).all()
    densest_cell = cells.loc[cells.n_neighbors.idxmax()]
    dx = cells.x - densest_cell.x
    dy = cells.y - densest_cell.y
    weights = ((dx.abs() <= 5) & (dy.abs() <= 5)) / (1 + np.hypot(dx, dy))
    assert densest_cell.robust_lonely == pytest.approx(weights @ cells.n_neighbors)


def test_grid_summary_averages_last_week_of_scoring_rows(summary, tiny_dir):
    reference_sql = ReferenceSql(tiny_dir)
    reference_sql.redefine(
        "newest_day_hours",
        """SELECT DISTINCT ts FROM scoring_readings
        QUALIFY epoch(ts) > max(epoch(ts)) OVER () - 168 * 3600""",
    )
    expected = reference_sql.query(
        """SELECT x, y, count(*) AS n_hours, avg(coalesce(v.n_neighbors, 0)) AS n_neighbors,
            avg(1 / (coalesce(v.n_neighbors, 0) + 1)) AS lonely_factor
        FROM scoring_features LEFT JOIN neighbor_vectors v USING (ts, x, y) GROUP BY x, y"""
    )
    assert_tables_equal(summary.select(expected.column_names), expected)


def test_incremental_scoring_with_overlapping_dates_matches_full_run(
    spark, tiny_dir, out_dir, tmp_path, summary, reported
):
    (tmp_path / PRODUCTION_MODEL).symlink_to(Path(out_dir) / PRODUCTION_MODEL)
    for dates in (Dates(last=date(2019, 11, 3)), Dates(first=date(2019, 11, 3))):
        incremental_df = jobs.predict_grid(spark, tiny_dir, str(tmp_path), dates=dates)
    new_hours = [
        hour for hour in get_stored_hours(Store(spark, tmp_path)) if hour >= NOVEMBER_4
    ]
    assert reported("scoring")["new_hours"] == len(new_hours) > 0
    assert_tables_equal(incremental_df, summary)


def test_streamed_history_average_matches_grid_summary(
    spark, tiny_dir, out_dir, summary, train
):
    maps_df = jobs.stream_weekly_maps(spark, tiny_dir, out_dir)
    hourly_df = spark.read.parquet(f"{out_dir}/hourly_predictions").where(
        "x = 150 AND y = 100"
    )
    preds_by_hour = dict(collect_rows(hourly_df.select("ts", "preds")))
    actual = collect_rows(
        maps_df.where("x = 150 AND y = 100").select("period_end", "n_hours", "preds")
    )
    assert (
        len(actual)
        == (max(preds_by_hour).date() - min(preds_by_hour).date()).days + 1
        > 7
    )
    for end, *count_and_mean in actual:
        week_preds = [
            preds
            for ts, preds in preds_by_hour.items()
            if end - timedelta(7) <= ts < end
        ]
        assert count_and_mean == pytest.approx([len(week_preds), np.mean(week_preds)])
    history = spark.read.parquet(f"{out_dir}/streamed_prediction_history").groupBy(
        "x", "y"
    )
    assert_tables_equal(
        history.avg("preds").toDF("x", "y", "preds"), summary["x", "y", "preds"]
    )


def test_plan_network_returns_sites_for_every_valid_request(
    spark, tiny_dir, tiny_sql, out_dir, summary
):
    sites_df = jobs.plan_network(spark, tiny_dir, out_dir)
    sql = "SELECT request_id, place AS pick, n_candidates FROM ranked_candidates WHERE place <= q"
    assert_tables_equal(
        sites_df.select("request_id", "pick", "n_candidates"), tiny_sql.query(sql)
    )
    picks = sites_df.toPandas().sort_values("pick")
    request_scores = picks.groupby("request_id").score
    assert (
        picks.score.between(0, 1).all()
        and (request_scores.first() == request_scores.max()).all()
    )
    assert not picks.duplicated(["request_id", "x", "y"]).any()

    store = Store(spark, out_dir)
    rejected_df = store.load(
        "refused_requests", "request_id bigint, status string", "json"
    )
    sql = "SELECT request_id, status FROM validate_map_requests WHERE status <> 'ok'"
    assert_tables_equal(rejected_df, tiny_sql.query(sql))
    layers_df = store.load("map_layers", "layer string", "json").distinct()
    assert sorted(collect_rows(layers_df)) == [("emitter",), ("heat",), ("sensor",)]
