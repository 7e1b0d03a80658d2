"""Schema alignment, unions and simple value filters for DataFrames."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    concat_ws,
    expr,
    inline_outer,
    lit,
    nullif,
    struct,
    trim,
)
from pyspark.sql.types import StringType, StructType

from sensorgrid.functions.numbers import finite_or_null, is_finite


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is computed once per row.

    Predicate pushdown inlines a projected expression into every later filter on it, so a parser
    would run many times per row. A generator, even a single-row one, acts as an optimizer barrier.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *other_cols, inline_outer(array(struct(*columns)))
    )


def conform_to_schema(
    df: DataFrame,
    schema: StructType | str,
    renames: Mapping[str, str] | None = None,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Select and cast exactly the columns of `schema`, matched by name after `renames`.

    Missing columns are filled with their default or null; values that fail to cast become null.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    renamed = df.withColumnsRenamed(dict(renames or {}))
    missing_cols = [name for name in schema.names if name not in renamed.columns]
    filled = renamed.withColumns(
        {name: lit((defaults or {}).get(name)) for name in missing_cols}
    )
    return filled.select(
        [col(f.name).try_cast(f.dataType).alias(f.name) for f in schema]
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def within_bounds(bounds: Mapping[str, tuple[float | None, float | None]]) -> Column:
    """Check that each column is finite and strictly within its bounds; None means unbounded."""
    conditions = [is_finite(name) for name in bounds]
    conditions += [
        col(name) > low for name, (low, _) in bounds.items() if low is not None
    ]
    conditions += [
        col(name) < high for name, (_, high) in bounds.items() if high is not None
    ]
    return reduce(operator.and_, conditions)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that are null or blank in every row."""
    values = [
        (
            nullif(trim(field.name), lit(""))
            if field.dataType == StringType()
            else field.name
        )
        for field in df.schema
    ]
    counts = df.agg(*[F.count(value) for value in values]).first()
    return df.select(
        [name for name, count in zip(df.columns, counts, strict=True) if count]
    )


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy assertion that fails any job reading a row with a null in one of `columns`."""
    all_non_null = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
    null_cols = concat_ws(
        ", ", *[expr(f"nvl2(`{name}`, NULL, '{name}')") for name in columns]
    )
    return df.where(
        assert_true(all_non_null, concat(lit("null in "), null_cols)).isNull()
    )
