"""Deterministic hash-based splits and samples, unaffected by row order and task retries."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    conv,
    get,
    lit,
    md5,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DataType

from sensorgrid.functions import ColumnOrName, column
from sensorgrid.operators.ranking import running_total

TRAIN, DEV, TEST = "train", "dev", "test"
SPLIT_WEIGHTS = {TRAIN: 7, DEV: 1, TEST: 2}

_PREFIX_DIGITS = 15


def hash_key(key: ColumnOrName, seed: int | None = None) -> Column:
    """Return the hex MD5 digest of the key as a string, prefixed with 'seed:' if seeded."""
    key_str = column(key).cast("string")
    return md5(key_str if seed is None else concat(lit(f"{seed}:"), key_str))


def split_label(
    key: ColumnOrName,
    weights: Mapping[str, int] = SPLIT_WEIGHTS,
    seed: int | None = None,
) -> Column:
    """Return a row's split label. It depends only on the key, so is stable as the table grows."""
    labels = [label for label, weight in weights.items() for _ in range(weight)]
    hash_value = conv(substring(hash_key(key, seed), 1, 8), 16, 10).cast("bigint")
    return get(lit(labels), (hash_value % len(labels)).cast("int"))


def split_by_group(
    df: DataFrame,
    key: str,
    weights: Mapping[str, int] = SPLIT_WEIGHTS,
    seed: int | None = None,
) -> DataFrame:
    """Add a `dataset` column giving each split an exact fraction of the groups, regardless of size.

    Groups are ordered by digest. Splits are allocated in reverse order, each taking its fraction
    of the remaining groups, rounded up. Only the boundary keys are collected and every row is
    compared with them, which avoids a skewed join on large groups.
    """
    default_label, *held_out = weights
    sort_key = struct(hash_key(key, seed).alias("digest"), col(key).alias("key"))
    groups = running_total(
        df.select(key).distinct().select(sort_key.alias("place")), ["place"]
    )

    n_assigned = lit(0)
    remaining_weight = sum(weights.values())
    boundary_aggs = []
    for label in reversed(held_out):
        fraction = Fraction(weights[label], remaining_weight)
        n_assigned += ceil(
            (col("total") - n_assigned) * fraction.numerator / fraction.denominator
        )
        remaining_weight -= weights[label]
        boundary_aggs.append(
            F.max(when(col("running") == n_assigned, col("place"))).alias(label)
        )
    boundaries = groups.agg(*boundary_aggs).first()

    dataset = lit(default_label)
    for label in held_out:
        if boundary := boundaries[label]:
            upper_bound = _boundary_literal(boundary, df.schema[key].dataType)
            dataset = when(sort_key <= upper_bound, label).otherwise(dataset)
    return df.withColumn("dataset", dataset)


def sample_exact_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Return the `n` rows with the lowest seeded digest of their unique key, or all if fewer.

    Digests are uniformly distributed, so a cutoff leaves only slightly more than `n` to rank; in
    the unlikely case that it leaves too few, it is doubled. The input is then filtered against the
    n-th digest without a shuffle.
    """
    n_rows = df.count()
    if n_rows <= n or n <= 0:
        return df.where(lit(n > 0))
    sort_key = struct(hash_key(key, seed).alias("digest"), col(key).alias("key"))
    keys_df = df.select(sort_key.alias("place"))
    fraction = (n + 6 * math.sqrt(n) + 20) / n_rows
    nth_row = None
    while nth_row is None:
        cutoff = f"{int(fraction * 16**_PREFIX_DIGITS):0{_PREFIX_DIGITS}x}"
        candidates = (
            keys_df.where(col("place.digest") < cutoff) if fraction < 1 else keys_df
        )
        nth_row = (
            running_total(candidates, ["place"]).where(col("running") == n).first()
        )
        fraction *= 2
    return df.where(
        sort_key <= _boundary_literal(nth_row.place, df.schema[key].dataType)
    )


def _boundary_literal(boundary: Row, key_type: DataType) -> Column:
    key = lit(boundary["key"]).cast(key_type)
    return struct(lit(boundary["digest"]).alias("digest"), key.alias("key"))


def assign_folds(df: DataFrame, key: str, n_folds: int, seed: int) -> DataFrame:
    """Add a 0-based `fold`, round-robin in seeded digest order; sizes differ by at most one."""
    numbered = running_total(df, [hash_key(key, seed), key])
    return numbered.select(
        *df.columns, (col("running") % n_folds).cast("int").alias("fold")
    )
