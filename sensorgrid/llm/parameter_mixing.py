"""Train a `LogBilinear` model on sparse trigram counts without collecting them to the driver.

Counts are partitioned into bounded-size shards, each representative of the corpus. In each round,
every shard trains a local copy of the model and Spark averages the copies (iterative parameter
mixing; McDonald, Hall and Mann, 2010). Sharding and sampling are hash-based and averaging uses
integer sums, so the model depends only on the counts and task retries are deterministic.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
)

from sensorgrid.llm.log_bilinear import LogBilinear, NoiseDistribution, TrainingConfig
from sensorgrid.llm.steps import map_slices, stored
from sensorgrid.runtime import scratch_scope

# Maximum weight of a training example, as a multiple of the mean trigram count.
_MAX_EXAMPLE_WEIGHT = 4
_FIXED_POINT_SCALE = 2.0**40


def fit_network(
    trigrams: DataFrame,
    noise: NoiseDistribution,
    training: TrainingConfig = TrainingConfig(),
) -> LogBilinear:
    """Fit a model to distinct `trigram` ids (encoded as for `LogBilinear.trained`) and counts `n`.

    Empty input returns the initial model, which approximates the noise distribution.
    """
    model = LogBilinear.initial(noise, training)
    with scratch_scope():
        trigrams = stored(trigrams)
        n_distinct, n_tokens = trigrams.agg(count("*"), F.sum("n")).first()
        if not n_distinct:
            return model
        n_shards = math.ceil(n_distinct / training.shard_trigrams)
        shards = stored(
            dealt(
                trigrams,
                n_shards,
                math.ceil(_MAX_EXAMPLE_WEIGHT * n_tokens / n_distinct),
            )
        )
        for round_idx in range(training.rounds):
            train_fn = partial(
                model.trained, noise=noise, training=training, n_tokens=n_tokens
            )
            model = model.with_values(
                _train_and_average(shards, train_fn, n_tokens, round_idx)
            )
    return model


def dealt(trigrams: DataFrame, n_shards: int, max_weight: int) -> DataFrame:
    """Return one row per `shard`, with `trigrams` serialized as int64 and `weights` as float32.

    Counts above `max_weight` are split across shards and then into examples of at most that weight,
    so that a very frequent trigram cannot dominate a shard or a batch.
    """

    def serialize_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := [batch for batch in batches if batch.num_rows]:
            shard_ids, trigram_ids, counts = (
                c.to_numpy() for c in pa.Table.from_batches(batches).columns
            )
            order = np.argsort(trigram_ids)
            n_examples = -(-counts[order] // max_weight)
            columns = trigram_ids[order], (counts[order] / n_examples).astype(
                np.float32
            )
            serialized = [
                [np.repeat(column, n_examples).tobytes()] for column in columns
            ]
            yield pa.record_batch(
                [*serialized, shard_ids[:1]], names=["trigrams", "weights", "shard"]
            )

    n_splits = least(ceil(col("n") / max_weight), lit(n_shards)).cast("int")
    split_df = trigrams.withColumn("spread", n_splits)
    split_df = split_df.withColumn(
        "part", explode(sequence(lit(0), col("spread") - 1))
    ).select(
        ((pmod(F.hash("trigram"), lit(n_shards)) + col("part")) % n_shards).alias(
            "shard"
        ),
        "trigram",
        expr("(n + part) div spread").alias("n"),
    )
    sharded_df = split_df.repartitionById(n_shards, "shard")
    return sharded_df.mapInArrow(
        serialize_shard, "trigrams binary, weights binary, shard int"
    )


def _train_and_average(
    shards: DataFrame,
    train_fn: Callable[..., LogBilinear],
    n_tokens: int,
    round_idx: int,
) -> np.ndarray:
    """Run `train_fn` on each shard and return the token-weighted mean of the trained parameters."""

    def train_shard(
        trigrams: pa.Scalar, weights: pa.Scalar, shard_id: pa.Scalar
    ) -> np.ndarray:
        trigrams = np.frombuffer(trigrams.as_buffer(), np.int64)
        weights = np.frombuffer(weights.as_buffer(), np.float32)
        local_model = train_fn(
            trigrams, weights, round_and_shard=(round_idx, shard_id.as_py())
        )
        shard_weight = weights.sum(dtype=np.float64) / n_tokens
        return np.rint(local_model.values * (shard_weight * _FIXED_POINT_SCALE)).astype(
            np.int64
        )

    def train_shards(*columns: pa.Array) -> list:
        param_sums = sum(map(train_shard, *columns))
        return [np.arange(len(param_sums)), param_sums]

    partial_sums = map_slices(shards, train_shards, "place int, value bigint")
    mean_params = (
        partial_sums.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    return (mean_params["value"].to_numpy() / _FIXED_POINT_SCALE).astype(np.float32)
