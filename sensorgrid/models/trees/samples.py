"""Training samples for the tree learners: a key, a fold, a label and an array of feature values.

All randomness is derived from hashes of the key, so a model depends only on its input rows. It is
not affected by cluster configuration or task retries.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from sensorgrid.models.trees.value_steps import (
    MIN_BIN_GAP,
    BIN_DTYPE,
    merge_value_bins,
    compute_bin_ids,
    build_value_bins,
)
from sensorgrid.operators.ranking import running_total
from sensorgrid.runtime import materialize, with_buffered_input, scratch_scope

SEED = 23
RANDOM_BITS = 53

# Maximum rows a task holds in memory; 72 MB with 32 features.
TASK_ROWS = 250_000
BLOCK_ROWS = 16_384

# A task merges the value bins of about _RANGE_VALUES values at a time and stores them in chunks
# of _PIECE_STEPS bins.
_RANGE_VALUES = 2**20
_PIECE_STEPS = 256
_RUN_SCHEMA = "feature bigint, step_range bigint, steps binary"
_PIECE_SCHEMA = (
    "feature bigint, low double, high double, weights array<bigint>, steps binary"
)


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles."""
    return array(*features).cast("array<double>")


def to_feature_matrix(values: pa.Array, n_features: int) -> np.ndarray:
    """Convert Arrow feature arrays to a matrix with one row per sample."""
    matrix = (
        values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), n_features)
    )
    if not np.isfinite(matrix).all():
        raise ValueError("a feature is missing or not finite")
    return matrix


def with_predictions(
    rows: DataFrame,
    values: Column,
    n_features: int,
    predict: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add a `predicted` column by applying `predict` to blocks of feature `values`."""

    @arrow_udf("double")
    def predict_udf(batch: pa.Array) -> pa.Array:
        blocks = np.array_split(
            to_feature_matrix(batch, n_features), 2 * len(batch) // BLOCK_ROWS + 1
        )
        return pa.array(np.concatenate([predict(block) for block in blocks]))

    return rows.withColumn("predicted", predict_udf(values))


def derive_salt(*seeds: int) -> np.uint64:
    """Derive a hash salt that gives each combination of seeds its own random stream."""
    return np.random.SeedSequence(seeds).generate_state(1, np.uint64)[0]


def splitmix64(keys: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Hash each key with SplitMix64 to a 64-bit word whose leading `RANDOM_BITS` bits are random."""
    state = keys.astype(np.int64, copy=False).view(np.uint64) + salt
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> shift
        state *= np.uint64(factor)
    return state


def random_bits(keys: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Return an integer of `RANDOM_BITS` random bits for each key."""
    return (splitmix64(keys, salt) >> 64 - RANDOM_BITS).view(np.int64)


def uniform(keys: np.ndarray, *seeds: int) -> np.ndarray:
    """Return a uniform value in [0, 1) for each key, independent across seeds."""
    return random_bits(keys, derive_salt(*seeds)) * 2.0**-RANDOM_BITS


def sample_dtype(n_features: int) -> np.dtype:
    """Return the structured dtype of a sample. Blocks of samples are shuffled as raw bytes."""
    fields = [("row", "<i8"), ("key", "<i8"), ("fold", "<i8"), ("label", "<f8")]
    return np.dtype([*fields, ("values", "<f8", (n_features,))])


def iter_sample_blocks(
    batches: Iterable[pa.RecordBatch], n_features: int
) -> Iterator[np.ndarray]:
    """Convert Arrow batches of samples to structured arrays of at most `BLOCK_ROWS` records."""
    for batch in batches:
        for offset in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(offset, BLOCK_ROWS)
            block = np.empty(rows.num_rows, sample_dtype(n_features))
            for name in block.dtype.names[:-1]:
                block[name] = rows[name].to_numpy(zero_copy_only=False)
            block["values"] = to_feature_matrix(rows["values"], n_features)
            if not np.isfinite(block["label"]).all():
                raise ValueError("a label is missing or not finite")
            yield block


def bin_features(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Map each value in a feature matrix to its bin index, the number of edges at or below it.

    The result is column-major, so each feature's bins are contiguous in memory.
    """
    bins = [
        np.searchsorted(feature_edges, column, "right")
        for feature_edges, column in zip(edges, values.T)
    ]
    return np.array(bins, np.uint8).T


@dataclass(frozen=True)
class Samples:
    """A materialized table of `row` (a unique ID), `key`, `fold`, `label` and `values`.

    `known_edges` caches precomputed `bin_edges`, keyed by the number of bins.
    """

    table: DataFrame
    features: tuple[str, ...]
    n_rows: int
    mean_label: float | None
    known_edges: Mapping[int, list[np.ndarray]] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        features: Sequence[str],
        label: str,
        fold: Column | None = None,
        *,
        are_stored: bool = False,
    ) -> "Samples":
        """Materialize samples from rows with a unique `key` and no null labels or features.

        Set `are_stored` if the rows are already materialized, to avoid writing them again.
        """
        table = rows.select(
            monotonically_increasing_id().alias("row"),
            xxhash64(*key).alias("key"),
            (lit(0) if fold is None else fold).cast("bigint").alias("fold"),
            col(label).cast("double").alias("label"),
            feature_array(features).alias("values"),
        )
        aggregates = count("*").alias("n"), avg("label").alias("mean")
        if are_stored:
            stats = table.agg(*aggregates).first()
        else:
            table = materialize(
                table.observe(observation := Observation(), *aggregates)
            )
            stats = observation.get
        if not stats["n"]:
            raise ValueError("there are no rows to fit a model on")
        return cls(table, tuple(features), stats["n"], stats["mean"])

    def bin_edges(self, n_bins: int) -> list[np.ndarray]:
        """Return each feature's edges for at most `n_bins` equal-frequency bins.

        A value's weight is capped at one bin's share, so a feature that is mostly 0 still has bins
        for its other values. Each edge is the midpoint of the two adjacent values.
        """
        return (
            self if n_bins in self.known_edges else self.with_edges(n_bins)
        ).known_edges[n_bins]

    def with_edges(self, *bin_counts: int) -> "Samples":
        """Return a copy with `bin_edges` precomputed for all `bin_counts` in a single pass."""
        for n_bins in bin_counts:
            if not 2 <= n_bins <= 255:
                raise ValueError(f"a feature takes from 2 to 255 bins, not {n_bins}")
        weight_caps = [math.ceil(self.n_rows / n_bins) for n_bins in bin_counts]
        with scratch_scope():
            chunks = materialize(self._pieces(weight_caps))
            edges = {}
            for index, (n_bins, weight_cap) in enumerate(zip(bin_counts, weight_caps)):
                weighted = chunks.withColumn("weight", get("weights", index)).drop(
                    "weights"
                )
                edges[n_bins] = self._edges(weighted, n_bins, weight_cap)
        return replace(self, known_edges=edges)

    def _range_starts(self) -> np.ndarray:
        """Sample range boundaries per feature. They affect only partitioning, not the bin edges."""
        n_features = len(self.features)
        samples_per_range = 32
        if self.n_rows <= _RANGE_VALUES:
            return np.empty((n_features, 0))
        sampled = self.table.select("values").sample(
            min(samples_per_range / _RANGE_VALUES, 1.0), SEED
        )
        values = to_feature_matrix(
            sampled.toArrow()["values"].combine_chunks(), n_features
        )
        return np.sort(compute_bin_ids(values.T))[
            :, samples_per_range::samples_per_range
        ]

    def _pieces(self, weight_caps: Sequence[int]) -> DataFrame:
        """Return each feature's value bins (`steps`) in sorted chunks, with `weights` for each cap."""
        n_features = len(self.features)
        range_starts = self._range_starts()

        @with_buffered_input
        def count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (
                to_feature_matrix(
                    batch["values"].slice(offset, BLOCK_ROWS), n_features
                ).T.copy()
                for batch in batches
                for offset in range(0, len(batch), BLOCK_ROWS)
            )
            for buffered in batched(blocks, TASK_ROWS // BLOCK_ROWS):
                for feature, starts in enumerate(range_starts):
                    value_bins = build_value_bins(
                        np.concatenate([columns[feature] for columns in buffered])
                    )
                    runs = np.split(
                        value_bins,
                        compute_bin_ids(value_bins["low"]).searchsorted(starts),
                    )
                    runs_by_range = {
                        index: run.tobytes()
                        for index, run in enumerate(runs)
                        if len(run)
                    }
                    columns = [
                        [feature] * len(runs_by_range),
                        list(runs_by_range),
                        list(runs_by_range.values()),
                    ]
                    yield pa.record_batch(columns, ["feature", "step_range", "steps"])

        def merge_runs(runs: pa.Table) -> pa.Table:
            value_bins = merge_value_bins(runs["steps"].to_pylist())
            starts = np.arange(0, len(value_bins), _PIECE_STEPS)
            weights = [
                np.add.reduceat(value_bins["n"].clip(max=cap), starts)
                for cap in weight_caps
            ]
            return pa.table(
                {
                    "feature": pa.repeat(runs["feature"][0], len(starts)),
                    "low": value_bins["low"][starts],
                    "high": np.maximum.reduceat(value_bins["high"], starts),
                    "weights": np.transpose(weights).tolist(),
                    "steps": [
                        chunk.tobytes() for chunk in np.split(value_bins, starts[1:])
                    ],
                }
            )

        runs = self.table.select("values").mapInArrow(count_values, _RUN_SCHEMA)
        return runs.groupBy("feature", "step_range").applyInArrow(
            merge_runs, _PIECE_SCHEMA
        )

    def _edges(
        self, chunks: DataFrame, n_bins: int, weight_cap: int
    ) -> list[np.ndarray]:
        """Compute bin edges, expanding only the chunks that cross a bin boundary.

        A chunk that lies within one bin is treated as a single value bin.
        """

        def expand_chunks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
                value_bins = np.frombuffer(chunk["steps"], BIN_DTYPE)
                weight = value_bins["n"].clip(max=weight_cap)
                running = chunk["running"] - chunk["weight"] + weight.cumsum()
                feature, total = (
                    np.full(len(value_bins), chunk[name])
                    for name in ("feature", "total")
                )
                columns = [
                    feature,
                    value_bins["low"],
                    value_bins["high"],
                    weight,
                    running,
                    total,
                ]
                yield pa.record_batch(columns, column_names)

        column_names = ["feature", "low", "high", "weight", "running", "total"]
        cumulative = running_total(
            chunks.select(column_names[:4]), ["low"], "weight", by=["feature"]
        )
        first_bin, last_bin = (
            floor(bound * n_bins / col("total"))
            for bound in (col("running") - col("weight"), col("running"))
        )
        boundary_chunks = broadcast(cumulative.where(first_bin != last_bin))
        expanded = chunks.select("feature", "low", "steps").join(
            boundary_chunks, ["feature", "low"]
        )
        expanded = expanded.mapInArrow(
            with_buffered_input(expand_chunks), cumulative.schema
        )
        combined = cumulative.where(first_bin == last_bin).unionByName(expanded)
        bounds = [F.min("low").alias("low"), F.max("high").alias("high")]
        bin_index = floor((col("running") - col("weight") / 2) * n_bins / col("total"))
        bins = (
            combined.groupBy("feature", bin_index).agg(*bounds).toArrow().sort_by("low")
        )
        feature, low, high = (
            bins[name].to_numpy() for name in ("feature", "low", "high")
        )
        adjacent_values = [
            (high[feature == f][:-1], low[feature == f][1:]) for f in np.unique(feature)
        ]
        return [
            ((below + above) / 2)[above - below > MIN_BIN_GAP]
            for below, above in adjacent_values
        ]
