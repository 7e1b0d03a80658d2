"""Tests for ranking, quantiles, sampling, imputation and data profiling."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, log

from sensorgrid import jobs
from sensorgrid.operators import imputation, profiling, ranking, sampling, shaping
from sensorgrid.runtime import create_local_df
from tests.support import (
    collect_multiset,
    temporary_conf,
    append_raw_file,
    collect_rows,
    utc,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_values_df(spark, values):
    return create_local_df(spark, [(value,) for value in values], "v double")


def md5(text):
    return hashlib.md5(str(text).encode()).hexdigest()


def test_exact_quantiles_match_numpy_across_range_partitions_with_skew(spark):
    values = [*np.random.default_rng(6).normal(size=2000).tolist(), *[0.5] * 1000]
    df = create_values_df(spark, [*values, None, math.nan, -math.inf])
    probabilities = [0, 0.25, 0.5, 0.995, 1]
    with temporary_conf(spark, NO_COALESCE_SETTINGS):
        ((_, actual),) = collect_rows(ranking.exact_quantiles(df, ["v"], probabilities))
    assert actual == pytest.approx(
        np.quantile(values, probabilities).tolist(), abs=1e-12
    )


def test_trim_excludes_cutoff_and_drops_all_rows_when_fit_data_is_empty(spark):
    df = create_values_df(spark, [1.0, 2.0, 2.0, 2.0, 9.0])
    assert collect_rows(ranking.trim_above_quantile(df, "v", 0.5)) == [(1.0, 2.0)]
    assert (
        collect_rows(ranking.trim_above_quantile(df, "v", 0.5, df.where("v > 9"))) == []
    )


def test_ties_get_floored_average_rank(spark):
    df = create_values_df(spark, [9.0, 5.0, 5.0, 0.0, 0.0, 0.0])
    assert dict(collect_rows(df.select("v", ranking.average_rank("v")))) == {
        9: 1,
        5: 2,
        0: 5,
    }


@pytest.mark.parametrize("n_groups", [1, 2, 6, 10, 83])
def test_group_split_has_exact_proportions(spark, n_groups):
    rows = [(group,) for group in range(n_groups)] + [(0,)] * 50
    with temporary_conf(spark, NO_COALESCE_SETTINGS):
        split = sampling.split_by_group(create_local_df(spark, rows, "id bigint"), "id")
    n_test = math.ceil(n_groups / 5)
    labels = (
        ["test"] * n_test
        + ["dev"] * math.ceil((n_groups - n_test) / 8)
        + ["train"] * n_groups
    )
    label_by_group = dict(zip(sorted(range(n_groups), key=md5), labels, strict=False))
    assert collect_multiset(split) == Counter(
        (group, label_by_group[group]) for (group,) in rows
    )


@pytest.mark.parametrize("n", [0, 25, 4000])
def test_sample_selects_lowest_hashes_regardless_of_partitioning(spark, n):
    sample = sampling.sample_exact_n(spark.range(3000).repartition(5), "id", n, seed=55)
    expected_keys = sorted(range(3000), key=lambda key: md5(f"55:{key}"))[:n]
    assert sorted(key for (key,) in collect_rows(sample)) == sorted(expected_keys)


def test_fold_sizes_are_balanced(spark):
    folds = sampling.assign_folds(spark.range(100), "id", 3, seed=1)
    assert sorted(collect_multiset(folds.select("fold")).values()) == [33, 33, 34]


def test_imputes_nulls_with_per_timestamp_mean(either_spark):
    noon = utc("2019-11-01 12:00")
    night = utc("2019-11-01 23:00")
    rows = [(noon, v, v) for v in (4.0, None, 8.0)] + [(night, None, None)]
    df = create_local_df(either_spark, rows, "ts timestamp, pm double, wind double")
    imputed = imputation.fill_with_timestamp_mean(
        df, ["pm"], df, nulls_as_zero=["wind"]
    )
    assert set(collect_rows(imputed.drop("ts"))) == {(4, 4), (6, 4), (8, 8), (None, 0)}


def test_mean_imputation_uses_only_fit_rows(spark):
    df = create_values_df(spark, [2.0, 100.0, None])
    assert collect_rows(imputation.fill_with_mean(df, ["v"], df.where("v < 9")))[
        -1
    ] == (2,)
    assert collect_rows(imputation.fill_with_mean(df, ["v"], df.where("v < 0")))[
        -1
    ] == (0,)


def test_variable_wind_falls_back_from_midpoint_to_mode_to_mean(spark):
    def impute_directions(rows):
        df = create_local_df(
            spark, rows, "wind_direction string, variable_wind_info string"
        )
        null_speeds = dict.fromkeys(
            ["wind_speed", "gust_speed"], lit(None).cast("double")
        )
        reports = imputation.impute_wind(df.withColumns(null_speeds))
        return collect_rows(reports.select("direction", "method"))

    wind_rows = [("011", "100V200"), ("VRB", "300V341"), ("VRB", None), ("///", None)]
    assert impute_directions(wind_rows) == [
        (11, "reported"),
        (320, "midpoint"),
        (150, "mode"),
        (160, "mean"),
    ]
    assert impute_directions([("VRB", None)]) == [(None, "mean")]


def test_constant_column_scales_to_zero(spark):
    scaled = imputation.min_max_scale(
        create_values_df(spark, [2.0, 3.0, 6.0]), a=col("v"), b=lit(4.0)
    )
    assert collect_rows(scaled.drop("v")) == [(0, 0), (0.25, 0), (1, 0)]


def test_only_last_histogram_bin_includes_upper_edge(spark):
    df = create_values_df(spark, [-1.0, 0.0, 30.0, 60.0, 60.1, None, math.nan])
    bins = profiling.histogram(df, col("v"), [0, 30, 60])
    assert collect_rows(bins) == [(0, 0, 30, 1), (1, 30, 60, 2)]
    constant_bins = profiling.equal_width_histogram(
        create_values_df(spark, [3.0, 3.0]), col("v"), 2
    )
    assert collect_rows(constant_bins) == [(0, 2.5, 3, 0), (1, 3, 3.5, 2)]
    assert (
        collect_rows(
            profiling.equal_width_histogram(create_values_df(spark, [0.0]), log("v"), 2)
        )
        == []
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1.0, 6.0, 0.1), (2.0, 4.0, 0.1), (3.0, 2.0, 0.1), (None, 9.0, 7.0)]
    df = create_local_df(spark, rows, "a double, b double, c double")
    actual = {
        a + b: stats
        for a, b, *stats in collect_rows(profiling.compute_correlations(df, "abc"))
    }
    assert actual["ab"] == actual["ba"] == [3, pytest.approx(-1)]
    assert actual["ac"] == [3, None] and actual["cc"] == [4, 1]


def test_profiles_sparse_and_all_null_columns(spark):
    rows = [
        ("b", None, 1.0),
        ("a", None, math.inf),
        ("", None, None),
        (None, None, None),
    ]
    df = create_local_df(spark, rows, "text string, none double, one double")
    categorical_stats = profiling.describe_categorical_columns(df, ["text", "none"])
    assert sorted(collect_rows(categorical_stats)) == [
        ("none", 0, 0, None, 0),
        ("text", 3, 3, "", 1),
    ]
    assert sorted(
        collect_rows(profiling.describe_numeric_columns(df, ["none", "one"]))
    ) == [
        ("none", 0, 4, *[None] * 7),
        ("one", 1, 3, 1, None, 1, 1, 1, 1, 1),
    ]
    assert collect_rows(profiling.audit_key_uniqueness(df, ["text", "none"])) == [
        (4, 4, 0, 0, 0)
    ]
    assert shaping.drop_empty_columns(df).columns == ["text", "one"]


def test_conform_to_schema_resolves_columns_by_name(spark):
    df = create_local_df(spark, [("7", "x", 1)], "ID string, zip string, extra int")
    schema = "id int, zip int, gusts boolean, speed double"
    conformed = shaping.conform_to_schema(df, schema, {"ID": "id"}, {"gusts": False})
    assert collect_rows(conformed) == [(7, None, False, None)]
    with pytest.raises(SparkRuntimeException, match="null in zip, speed"):
        shaping.require_non_null(conformed, conformed.columns).collect()


@pytest.fixture
def large_archive(tmp_path):
    """Write more rows than a sketch retains, a third with the same sensor, location and value."""
    rng, n = np.random.default_rng(7), 45_000
    values = np.where(np.arange(n) % 3, rng.lognormal(size=n), 2.0).tolist()
    timestamps = utc("2019-11-03 06:59"), utc("2019-11-03 07:00")
    rows = [
        {"entry_id": i, "sensor_id": i if i % 3 else 0, "created_at": timestamps[i % 2]}
        | {"lat": i / 1000 if i % 3 else 0.0, "lon": 1.0, "um2_5": value}
        for i, value in enumerate(values)
    ]
    nan_rows = [rows[0] | {"entry_id": -1, "lat": math.nan, "um2_5": math.nan}]
    append_raw_file(tmp_path, "sensor_readings", rows + nan_rows)
    return rows, np.array(values)


def test_approx_quantiles_are_within_rank_error_bound(spark, tmp_path, large_archive):
    _, values = large_archive
    actual = collect_rows(jobs.approx_quantiles(spark, str(tmp_path)))
    assert len(actual) == 30
    for column, per_mille, n, estimate in actual:
        if column != "um2_5":
            assert (n, estimate) == (0, None)
            continue
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (per_mille / 1000 + 1e-4) * n + 1
        assert (values <= estimate).sum() >= (per_mille / 1000 - 1e-4) * n - 1


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path, large_archive
):
    def collect_estimates():
        rows = collect_rows(jobs.approx_daily_distinct(spark, str(tmp_path)))
        return {period: counts for period, *counts in rows}

    before = collect_estimates()
    assert before["all"] == pytest.approx([45_001, 45_001, 30_001, 30_001], rel=0.05)
    assert before["2019-11-03"] == pytest.approx(
        [22_500, 22_500, 15_001, 15_001], rel=0.05
    )
    append_raw_file(tmp_path, "sensor_readings", large_archive[0][::-2])
    after = collect_estimates()
    assert after["all"][0] == 45_001 + 22_500
    assert {day: n[1:] for day, n in after.items()} == {
        day: n[1:] for day, n in before.items()
    }
