"""A k-nearest-neighbours virtual sensor that averages training readings close in time and space."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    inline_outer,
    lit,
    size,
    struct,
    try_divide,
    unix_seconds,
)

from sensorgrid.functions.clock import MINUTE_S
from sensorgrid.operators.keyed import join_lookup
from sensorgrid.operators.nearest import EUCLIDEAN, Neighbors
from sensorgrid.runtime import create_local_df
from sensorgrid.sources.tables import read_table, write_table

_AXES = ("minutes", "lat", "lon")
_READINGS_SCHEMA = (
    "entry_id bigint, minutes double, lat double, lon double, value double"
)
_SETTINGS_SCHEMA = "k int, minute_weight double"


def _with_weighted_minutes(readings: DataFrame, weight: float) -> DataFrame:
    return readings.withColumn("minutes", unix_seconds("ts") / MINUTE_S * weight)


@dataclass(frozen=True)
class NearestReadings:
    """A k-NN regressor that keeps its training readings in a distributed table.

    Distance is Euclidean over minutes times `minute_weight`, latitude and longitude. At the default
    weight of 1, a gap of one time slot outweighs any spatial distance within a region.
    """

    readings: DataFrame
    k: int
    minute_weight: float

    @classmethod
    def fit(
        cls, train: DataFrame, label: str, k: int, minute_weight: float = 1.0
    ) -> "NearestReadings":
        """Build the model from readings with `entry_id`, `ts`, `lat`, `lon` and a label column."""
        with_minutes = _with_weighted_minutes(train, minute_weight)
        return cls(
            with_minutes.select("entry_id", *_AXES, col(label).alias("value")),
            k,
            minute_weight,
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        spark = self.readings.sparkSession
        write_table(self.readings, f"{path}/readings")
        settings = create_local_df(
            spark, [(self.k, self.minute_weight)], _SETTINGS_SCHEMA
        )
        write_table(settings, f"{path}/settings", "json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NearestReadings":
        """Load a saved model."""
        settings = read_table(
            spark, f"{path}/settings", _SETTINGS_SCHEMA, "json"
        ).first()
        return cls(read_table(spark, f"{path}/readings", _READINGS_SCHEMA), *settings)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted`, the mean of the k nearest values, breaking ties by lowest id."""
        return self.sweep(df, [self.k]).drop("k")

    def sweep(self, df: DataFrame, k_values: Sequence[int]) -> DataFrame:
        """Return each row once per `k` with its `predicted` value, using one neighbour search."""
        search = Neighbors(
            self.readings,
            ["entry_id", "value"],
            max(k_values),
            metric=EUCLIDEAN,
            at=_AXES,
            may_broadcast=False,
        )
        means = []
        for k in k_values:
            values = F.slice("neighbors.value", 1, k)
            mean = try_divide(
                aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values)
            )
            means.append(struct(lit(k).alias("k"), mean.alias("predicted")))

        queries = _with_weighted_minutes(df, self.minute_weight)
        neighbors = search.of_places(queries, "neighbors", _AXES)
        predictions = neighbors.select(*_AXES, array(means).alias("means"))
        return join_lookup(queries, predictions, _AXES).select(
            *df.columns, inline_outer("means")
        )
