"""A random forest stored as a table of nodes."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    try_divide,
    xxhash64,
)

from sensorgrid.models.trees.ensemble import Ensemble
from sensorgrid.models.trees.growth import ForestSettings, grow_trees
from sensorgrid.models.trees.nodes import (
    NODE_DTYPE,
    NODE_SCHEMA,
    NULL_INDEX,
    group_nodes_by,
)
from sensorgrid.models.trees.parts import VoteFn, sum_tree_predictions
from sensorgrid.models.trees.samples import Samples, feature_array, with_predictions
from sensorgrid.runtime import (
    get_broadcast_threshold,
    broadcast_object,
    materialize,
    create_local_df,
)
from sensorgrid.sources.tables import read_table, write_table

_METADATA_SCHEMA = "features array<string>, settings string"


@dataclass(frozen=True)
class Forest:
    """A random forest regressor whose `nodes` refer to features by their index in `features`."""

    nodes: DataFrame
    features: tuple[str, ...]
    settings: ForestSettings

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: Sequence[str],
        features: Sequence[str],
        label: str,
        settings: ForestSettings = ForestSettings(),
    ) -> "Forest":
        """Fit a forest on rows with a unique `key`."""
        return cls.fit_samples(Samples.of(df, key, features, label), settings)

    @classmethod
    def fit_samples(
        cls, samples: Samples, settings: ForestSettings = ForestSettings()
    ) -> "Forest":
        """Fit a forest on materialized samples."""
        return cls(grow_trees(samples, settings.trees()), samples.features, settings)

    def save(self, path: str) -> None:
        """Write the nodes and the model metadata (feature order and settings)."""
        metadata = [(list(self.features), json.dumps(asdict(self.settings)))]
        write_table(self.nodes, f"{path}/nodes")
        write_table(
            create_local_df(self.nodes.sparkSession, metadata, _METADATA_SCHEMA),
            f"{path}/about",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a forest written by `save`."""
        features, settings = read_table(
            spark, f"{path}/about", _METADATA_SCHEMA
        ).first()
        nodes = read_table(spark, f"{path}/nodes", NODE_SCHEMA)
        return cls(nodes, tuple(features), ForestSettings(**json.loads(settings)))

    @cached_property
    def shape(self) -> Row:
        """The forest's `n_nodes`, maximum `depth`, and `lowest` and `highest` node values."""
        value_bounds = F.min("value").alias("lowest"), F.max("value").alias("highest")
        size_stats = count("*").alias("n_nodes"), F.max("depth").alias("depth")
        return self.nodes.agg(*size_stats, *value_bounds).first()

    def importances(self) -> list[float]:
        """Return each feature's share of a tree's total split gain, averaged over trees."""
        splits = self.nodes.where(col("feature") != NULL_INDEX)
        gains = np.zeros((self.settings.n_trees, len(self.features)))
        for tree, feature, gain in (
            splits.groupBy("tree", "feature").sum("gain").collect()
        ):
            gains[tree, feature] = gain
        gains = gains[gains.any(axis=1)]
        shares = gains / gains.sum(axis=1, keepdims=True)
        return (shares.sum(axis=0) / max(len(shares), 1)).tolist()

    def predict(self, df: DataFrame, values: Column | None = None) -> DataFrame:
        """Add `predicted`, the mean over trees, using the feature columns or a `values` array.

        A forest within the broadcast threshold scores rows without a shuffle. A larger one uses a
        shuffle and gives the same result.
        """
        values = feature_array(self.features) if values is None else values
        if self.shape.n_nodes * NODE_DTYPE.itemsize > get_broadcast_threshold(
            df.sparkSession
        ):
            return self._in_shuffle(
                df, values, lit(0), lambda _, batch: 0 * batch["row"]
            )
        ensemble = self._ensemble

        def predict_batch(batch: np.ndarray) -> np.ndarray:
            return ensemble.value.mean(batch)

        return self._in_range(
            with_predictions(df, values, len(self.features), predict_batch)
        )

    def predict_in_bag(
        self, df: DataFrame, key: Sequence[str], is_training_row: Column
    ) -> DataFrame:
        """Like `predict`, but also add `n_in_bag` and `in_bag_predicted`.

        These are the count and mean prediction of the trees that sampled the row, or 0 and null if
        none did. Excluding those trees from the mean gives the out-of-bag estimate. Bootstrap
        samples are derived from `key`, so they need not be stored.
        """
        trees = self.settings.trees(held_out=0)

        def is_in_bag(tree: int, batch: np.ndarray) -> np.ndarray:
            return np.sign(trees[tree].draws(batch), dtype=np.int64)

        n_trees, total = (
            F.sum(col(name) * col("sum_no")) for name in ("n_trees", "total")
        )
        in_bag_aggs = (
            n_trees.cast("int").alias("n_in_bag"),
            try_divide(total, n_trees).alias("in_bag_predicted"),
        )
        values = feature_array(self.features)
        return self._in_shuffle(
            df, values, is_training_row, is_in_bag, key, in_bag_aggs
        )

    @cached_property
    def _ensemble(self) -> Broadcast:
        ensemble = Ensemble(group_nodes_by(self.nodes.toArrow(), "tree"))
        return broadcast_object(self.nodes.sparkSession, ensemble)

    def _in_range(self, scored: DataFrame) -> DataFrame:
        """Clip predictions to the range of node values, which rounding can push a mean outside."""
        lower_clipped = greatest("predicted", lit(self.shape.lowest))
        return scored.withColumn(
            "predicted", least(lower_clipped, lit(self.shape.highest))
        )

    def _in_shuffle(
        self,
        df: DataFrame,
        values: Column,
        fold: Column,
        vote_fn: VoteFn,
        key: Sequence[str] = ("_row",),
        extra_aggs: Sequence[Column] = (),
    ) -> DataFrame:
        with_row_ids = materialize(df.withColumn("_row", monotonically_increasing_id()))
        samples = with_row_ids.select(
            col("_row").alias("row"),
            xxhash64(*key).alias("key"),
            fold.cast("bigint").alias("fold"),
            lit(0.0).alias("label"),
            values.alias("values"),
        )
        sums = sum_tree_predictions(self.nodes, samples, len(self.features), vote_fn)
        mean = (F.sum("total") / F.sum("n_trees")).alias("predicted")
        predictions = sums.groupBy(col("row").alias("_row")).agg(mean, *extra_aggs)
        return self._in_range(with_row_ids.join(predictions, "_row").drop("_row"))
