"""Tests that bin edges stay exact when values are counted and ranked in packed runs."""

import math
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from sensorgrid.models.trees import samples
from sensorgrid.operators.ranking import running_total


@pytest.fixture(scope="module")
def values():
    dense, noise = np.random.default_rng(3).normal(size=(2, 3000))
    near_ties = dense.round(1) + noise * 1e-6
    return pd.DataFrame(
        dict(dense=dense, sparse=dense * (noise > 1), close=near_ties, same=7.0)
    )


@pytest.fixture(scope="module")
def stored(spark, values):
    df = spark.createDataFrame(values.reset_index()).coalesce(3)
    return samples.Samples.of(df, ["index"], list(values), "dense")


def expected_bin_edges(column, n_bins):
    buckets = column.groupby(np.rint(column / 1e-6)).agg(["min", "max", "count"])
    weight = buckets["count"].clip(upper=math.ceil(len(column) / n_bins))
    bins = buckets.groupby(
        np.floor((weight.cumsum() - weight / 2) * n_bins / weight.sum())
    )
    left_max = bins["max"].max().to_numpy()[:-1]
    right_min = bins["min"].min().to_numpy()[1:]
    return ((left_max + right_min) / 2)[right_min - left_max > 1e-6]


def test_edges_are_exact_across_ranges_and_chunks(stored, values, monkeypatch):
    monkeypatch.setattr(samples, "_RANGE_VALUES", 400)
    monkeypatch.setattr(samples, "_PIECE_STEPS", 7)
    samples_with_edges = stored.with_edges(5, 32)
    for n_bins in (5, 32):
        expected = [expected_bin_edges(values[name], n_bins) for name in values]
        np.testing.assert_equal(samples_with_edges.bin_edges(n_bins), expected)


def test_ranks_far_fewer_rows_than_distinct_values(stored, values, monkeypatch):
    def spy_running_total(df, *args, **kwargs):
        record_row_count(df.count())
        return running_total(df, *args, **kwargs)

    record_row_count = Mock()
    monkeypatch.setattr(samples, "running_total", spy_running_total)
    expected = [expected_bin_edges(values[name], 8) for name in values]
    np.testing.assert_equal(stored.bin_edges(8), expected)
    assert record_row_count.call_args.args[0] < 30
