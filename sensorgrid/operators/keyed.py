"""Deduplication by key and lookup joins between fact and dimension tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from sensorgrid.functions import ColumnOrName
from sensorgrid.runtime import get_broadcast_threshold, materialize

_WORD_BYTES = 8


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the lowest `order_by` for each key. `order_by` must not be null."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the highest `order_by` for each key. `order_by` must not be null."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    # Partial aggregation reduces a hot key to one row per task before the shuffle. Aggregating each
    # column separately lets Spark prune the unused ones.
    aggregates = [
        agg_fn(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates).select(*df.columns)


def find_new_keys(
    current: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in `current` that are not in `existing`."""
    return current.select(*keys).distinct().join(existing, list(keys), "left_anti")


@dataclass(frozen=True)
class Dimension:
    """A dimension table that is materialized once, with its size measured in the same pass.

    Spark's size estimate for a derived table can be far off in either direction, and the facts are
    already being shuffled by the time adaptive query execution (AQE) corrects it. A dimension is
    broadcast only if its measured size is within the threshold. Otherwise both sides are shuffled
    directly into a sort-merge join, the plan shape AQE needs to split skewed partitions.
    """

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Dimension":
        """Materialize `df` and record its row count and approximate size in bytes."""
        observation = Observation()
        row_bytes = _estimate_struct_bytes(col, df.schema)
        observed = df.observe(
            observation, count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        )
        return cls(
            materialize(observed),
            observation.get["rows"],
            observation.get["bytes"] or 0,
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Dimension":
        """Apply a filter or projection, which must not increase the table's size."""
        return Dimension(transform(self.rows), self.n_rows, self.n_bytes)

    def attach(
        self, facts: DataFrame, on: Sequence[str] | Column, how: str = "left"
    ) -> DataFrame:
        """Join `facts`, as the left side, to this table."""
        right = broadcast(self.rows) if self.is_small else self.rows.hint("merge")
        return facts.join(right, on if isinstance(on, Column) else list(on), how)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str] | Column, how: str = "left"
) -> DataFrame:
    """Join `facts` to a lookup table that is used only once; see `Dimension`."""
    return Dimension.of(lookup).attach(facts, on, how)


def join_first_match(
    facts: DataFrame,
    candidates_col: str,
    n_candidates: int,
    lookup: DataFrame,
    key: str,
    on: Sequence[str],
    rank: str,
) -> DataFrame:
    """Join each fact to the first of its ranked candidate keys that has a match in `lookup`.

    `candidates_col` is an array of `key` values, and `lookup` has one row per `key` and `on`. The
    whole matching row is used even if it contains nulls. The `rank` column holds the 1-based
    position of the matching candidate.
    """
    row_struct = struct([name for name in lookup.columns if name not in on]).alias(
        "_row"
    )
    dimension = Dimension.of(lookup.select(key, *on, row_struct))
    joined = facts
    for index in range(n_candidates):
        joined = dimension.attach(
            joined.withColumn(key, get(candidates_col, index)), [key, *on]
        )
        joined = joined.withColumnRenamed("_row", f"_row_{index}")
    matches = [
        col(f"_row_{index}").withField(rank, lit(index + 1))
        for index in range(n_candidates)
    ]
    return joined.withColumn("_row", coalesce(*matches)).select(
        *facts.columns, "_row.*"
    )


def _estimate_struct_bytes(
    get_field: Callable[[str], Column], schema: StructType
) -> Column:
    """Estimate a row's size in memory: a header, one word per field and any variable-length data."""
    total = lit(_WORD_BYTES * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, StringType | ArrayType | StructType):
            total += coalesce(
                _estimate_value_bytes(get_field(field.name), field.dataType), lit(0)
            )
    return total


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return octet_length(value)
    if isinstance(data_type, StructType):
        return _estimate_struct_bytes(value.getField, data_type)
    if not isinstance(data_type.elementType, StringType | ArrayType | StructType):
        return array_size(value).cast("bigint") * _WORD_BYTES
    return aggregate(
        value,
        lit(0).cast("bigint"),
        lambda acc, item: acc
        + coalesce(_estimate_value_bytes(item, data_type.elementType), lit(0)),
    )
