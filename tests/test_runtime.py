"""Tests for input buffering and Arrow batch sizing for large rows."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, rand, repeat

from sensorgrid import runtime
from sensorgrid.models.trees.histograms import BinnedShards
from sensorgrid.models.trees.samples import Samples


@pytest.mark.parametrize("held_bytes", [100, 2**20])
def test_buffered_input_is_fully_consumed_before_yielding(monkeypatch, held_bytes):
    monkeypatch.setattr(runtime, "_HELD_BYTES", held_bytes)
    batches = [pa.record_batch({"n": [i] * 50}) for i in range(5)]
    batch_iter = iter(batches)
    buffered_fn = runtime.with_buffered_input(iter)
    first = next(results := buffered_fn(batch_iter))
    assert next(batch_iter, None) is None and [first, *results] == batches
    assert not list(buffered_fn([]))


def test_binning_consumes_all_samples_before_yielding(spark, monkeypatch):
    def spy_map_in_arrow(df, map_fn, schema):
        map_fns.append(map_fn)
        return map_in_arrow(df, map_fn, schema)

    samples = Samples.of(spark.range(100).withColumn("x", rand(1)), ["id"], ["x"], "x")
    map_fns = []
    map_in_arrow = type(samples.table).mapInArrow
    monkeypatch.setattr(type(samples.table), "mapInArrow", spy_map_in_arrow)
    BinnedShards(samples, 4).close()
    batch_iter = iter(samples.table.toArrow().to_batches(10))
    assert len(next(map_fns[0](batch_iter))) and next(batch_iter, None) is None


def test_small_arrow_batches_limits_batch_size_only_within_context(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    def get_max_batch_size():
        df = spark.range(0, 4, 1, 1).select(repeat(col("id").cast("string"), 2**21))
        return max(
            n
            for (n,) in df.toDF("text")
            .mapInArrow(get_batch_sizes, "n bigint")
            .collect()
        )

    with runtime.small_arrow_batches(spark):
        assert get_max_batch_size() == 1
    assert get_max_batch_size() == 4
