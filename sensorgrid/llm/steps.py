"""Shared Spark helpers for corpus operators: Arrow batch transforms and materialization."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from contextvars import copy_context

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorgrid.runtime import SHUFFLE_CLEANUP_SETTING as _FREE_SHUFFLE_FILES
from sensorgrid.runtime import materialize, scratch_scope, override_conf

SLICE_BYTES = 2 * 2**20


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(quoted_col(name).cast("string"), lit(""))


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of a text column, truncated to 128 bits."""
    return unhex(substring(sha2(text, 256), 1, 32))


def slice_by_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so the first (string) column has at most `SLICE_BYTES` plus one row."""
    return _slice_batches(batches, pc.binary_length, SLICE_BYTES)


def slice_by_items(
    batches: Iterable[pa.RecordBatch], n_items: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so the first (array) column has at most `n_items` elements plus one row."""
    return _slice_batches(batches, pc.list_value_length, n_items)


def _slice_batches(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.Array], pa.Array],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            sizes = size_fn(batch.column(0)).fill_null(0).to_numpy()
            slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
            bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(bounds, bounds[1:])
            )


def map_slices(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str | StructType,
    cut: Callable[
        [Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ] = slice_by_bytes,
) -> DataFrame:
    """Apply `compute` to each Arrow batch slice, producing any number of output rows.

    `compute` receives the slice's columns as Arrow arrays and returns one sequence per field in
    `schema`. Each sequence must be convertible to an Arrow array.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            columns = zip(compute(*batch.columns), arrow_schema.types, strict=True)
            yield pa.record_batch(
                [_to_arrow_array(*column) for column in columns], schema=arrow_schema
            )
        # Python workers are reused, and the next task may need memory from a different allocator.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, spark_schema)


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Append the columns in `schema` by applying `compute` to slices of `input_cols`.

    The first input column is treated as text, with nulls replaced by ''. Existing columns named in
    `schema` are replaced. All other columns pass through, regardless of their names.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = df.drop(*added_schema.names).columns
    selected_cols = list(dict.fromkeys([*input_cols, *passthrough_cols]))
    indices = [selected_cols.index(name) for name in passthrough_cols]
    n_inputs = len(input_cols)
    input_df = with_positional_names(df.select(*map(quoted_col, selected_cols)))

    def append_columns(*columns: pa.Array) -> list:
        texts = columns[0].cast(pa.large_string()).fill_null("")
        return [*(columns[i] for i in indices), *compute(texts, *columns[1:n_inputs])]

    output_schema = StructType(
        [*(input_df.schema[i] for i in indices), *added_schema.fields]
    )
    return map_slices(input_df, append_columns, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns to `_0`, `_1`, etc. to avoid collisions with columns added by a step."""
    return df.toDF(*(f"_{i}" for i in range(len(df.columns))))


def _shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Enable shuffle file cleanup for the session until the last concurrent writer finishes."""
    return override_conf(spark, _FREE_SHUFFLE_FILES)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and have Spark free its upstream shuffle files."""
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df)


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate tables it wrote."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stored, build())


def hash_sample(df: DataFrame, key: str, n: int) -> DataFrame:
    """Sample up to `n` distinct rows by a hash of `key`, keeping all if `df` has at most `n` rows.

    Prefiltering on the hash leaves only about `n` rows to sort, regardless of the partition count.
    """
    key_hash = xxhash64(key)
    prefiltered_df = df.where(pmod(key_hash, lit(max(df.count(), 1))) < n)
    return prefiltered_df.distinct().orderBy(key_hash).limit(n)


def collect_shards(
    df: DataFrame, row_bytes: Column, shard_bytes: int
) -> Iterator[pa.Table]:
    """Collect distinct rows to the driver in one or more shards of about `shard_bytes` each."""
    distinct_df = df.distinct()
    n_shards = math.ceil(
        (distinct_df.agg(F.sum(row_bytes)).first()[0] or 1) / shard_bytes
    )
    for shard in range(n_shards):
        yield distinct_df.where(
            pmod(xxhash64(*distinct_df.columns), lit(n_shards)) == shard
        ).toArrow()
