"""Data profiling. Each function aggregates before shuffling, so frequent values cause no skew."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    spark_partition_id,
    sqrt,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
)

from sensorgrid.functions.arrays import array_to_columns
from sensorgrid.functions.numbers import finite_or_null
from sensorgrid.operators.ranking import exact_quantiles
from sensorgrid.operators.shaping import nullify_non_finite
from sensorgrid.runtime import create_local_df

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_KLL_SIZE = 65_535
_MERGE_GROUPS = 512


def _named_struct(**fields: Column | str | float) -> Column:
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def _aggregate_to_rows(
    df: DataFrame, agg_structs: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute all structs of aggregates in a single pass and return one row per struct."""
    summary = df.groupBy(*by).agg(array(*agg_structs).alias("_records"))
    return summary.select(*by, inline("_records"))


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's counts, mean, sample stddev, min, max and exact quartiles.

    Non-finite values are treated as missing.
    """
    agg_structs = [
        _named_struct(
            column_name=name,
            n=count(name),
            n_missing=count("*") - count(name),
            mean=avg(name),
            stddev=stddev_samp(name),
            min_value=F.min(name),
            max_value=F.max(name),
        )
        for name in columns
    ]
    quartiles = exact_quantiles(df, columns, list(_QUARTILES.values()))
    summary = _aggregate_to_rows(nullify_non_finite(df, columns), agg_structs).join(
        quartiles, "column_name", "left"
    )
    leading_cols = ["column_name", "n", "n_missing", "mean", "stddev", "min_value"]
    return summary.select(
        *leading_cols, *array_to_columns("quantiles", list(_QUARTILES)), "max_value"
    )


def describe_categorical_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts and the mode of each column cast to string; ties go to the smallest value."""
    string_df = df.select([col(name).cast("string") for name in columns])
    unpivoted = string_df.unpivot([], list(columns), "column_name", "value").dropna()
    counts = unpivoted.groupBy("column_name", "value").count()
    zero_rows = [(name, 0) for name in columns]
    zero_counts = create_local_df(
        df.sparkSession, zero_rows, "column_name string, count bigint"
    )
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n"),
            count("value").alias("n_distinct"),
            F.min(struct(-col("count"), "value"))["value"].alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )


def _sketch_merge_group() -> Column:
    """Return the salt key for a two-stage sketch merge, so no single task merges every sketch."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("_tasks")


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], per_mille: Sequence[int]
) -> DataFrame:
    """Return the finite-value count `n` and a quantile `estimate` per column and `per_mille`.

    The estimate is an observed value taken from a KLL sketch of the maximum size. Its rank error is
    below 0.00005 * n with 99% confidence, and is typically a tenth of that.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    value = finite_or_null("value")
    sketches = (
        unpivoted.groupBy("column_name", _sketch_merge_group())
        .agg(
            count(value).alias("n"),
            kll_sketch_agg_double(value, _KLL_SIZE).alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    ranks = lit([p / 1000 for p in per_mille])
    estimates = when(col("n") > 0, kll_sketch_get_quantile_double("sketch", ranks))
    requested = [(name, p, i) for name in columns for i, p in enumerate(per_mille)]
    return (
        create_local_df(
            df.sparkSession, requested, "column_name string, per_mille int, at int"
        )
        .join(
            sketches.select("column_name", "n", estimates.alias("all")),
            "column_name",
            "left",
        )
        .select("column_name", "per_mille", "n", get("all", "at").alias("estimate"))
        .fillna(0, ["n"])
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over rows where both are non-null.

    The correlation is null if either column is constant on those rows.
    """
    pair_stats = {}
    for a, b in combinations_with_replacement(columns, 2):
        not_null_filter = f"FILTER (WHERE `{a}` IS NOT NULL AND `{b}` IS NOT NULL)"
        variance_checks = [
            f"min(`{name}`) {not_null_filter} < max(`{name}`) {not_null_filter}"
            for name in (a, b)
        ]
        denominator = sqrt(regr_sxx(a, b)) * sqrt(regr_syy(a, b))
        pearson = lit(1.0) if a == b else try_divide(regr_sxy(a, b), denominator)
        pair_stats[a, b] = pair_stats[b, a] = {
            "n": regr_count(a, b),
            "correlation": when(expr(" AND ".join(variance_checks)), pearson),
        }
    pairs = product(columns, columns)
    return _aggregate_to_rows(
        df,
        [_named_struct(column_a=a, column_b=b, **pair_stats[a, b]) for a, b in pairs],
    )


def histogram(df: DataFrame, value: Column, edges: Sequence[float]) -> DataFrame:
    """Return each `bin` with its edges and count `n`. Bins are [lower, upper); the last is closed."""
    value_column, bins = col("_value"), []
    for i, (lower, upper) in enumerate(zip(edges, edges[1:], strict=False)):
        is_last = i == len(edges) - 2
        within_upper = value_column <= upper if is_last else value_column < upper
        n = count_if((value_column >= lower) & within_upper)
        bins.append(_named_struct(bin=i, lower_edge=lower, upper_edge=upper, n=n))
    return _aggregate_to_rows(df.select(value.alias("_value")), bins)


def equal_width_histogram(df: DataFrame, value: Column, n_bins: int) -> DataFrame:
    """Return a `histogram` of equal-width bins from min to max; empty if there are no values."""
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None:
        return histogram(df, value, [0.0, 1.0]).limit(0)
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / n_bins
    return histogram(
        df, value, [*(low + width * i for i in range(n_bins)), float(high)]
    )


def count_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows`, `n_null` and `null_share` per group and `column_name`."""
    n_rows = count("*")
    agg_structs = [
        _named_struct(column_name=c, n_rows=n_rows, n_null=n_rows - count(c))
        for c in columns
    ]
    return _aggregate_to_rows(df, agg_structs, by).withColumn(
        "null_share", try_divide("n_null", "n_rows")
    )


def compute_slot_fill_rates(
    df: DataFrame, slot_cols: Sequence[str], tolerance: float = 1e-6
) -> DataFrame:
    """Return the count and fraction of rows with a non-zero value for each `slot` index."""
    agg_structs = [
        _named_struct(
            slot=slot, n_rows=count("*"), n_filled=count_if(F.abs(name) > tolerance)
        )
        for slot, name in enumerate(slot_cols)
    ]
    return _aggregate_to_rows(df, agg_structs).withColumn(
        "filled_share", try_divide("n_filled", "n_rows")
    )


def profile_column_usage(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return `n_rows` and the comma-separated `empty_columns` and `used_columns` per group."""
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        concat_ws(",", *[when(count(c) == 0, c) for c in columns]).alias(
            "empty_columns"
        ),
        concat_ws(",", *[when(count(c) > 0, c) for c in columns]).alias("used_columns"),
    )


def audit_key_uniqueness(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of row and distinct key counts to detect duplicates and fan-out."""
    key_not_null = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key_cols))
    rows_per_key = col("count")
    totals = (
        df.groupBy(*key_cols)
        .count()
        .agg(
            F.sum(rows_per_key).alias("n_rows"),
            F.sum(when(~key_not_null, rows_per_key)).alias("n_null_key"),
            count_if(key_not_null).alias("n_keys"),
            count_if(key_not_null & (rows_per_key > 1)).alias("n_repeated_keys"),
            F.max(when(key_not_null, rows_per_key)).alias("max_rows_per_key"),
        )
    )
    return totals.fillna(0)


def estimate_distinct(
    df: DataFrame, period: Column, values: Mapping[str, Column], log_size: int = 14
) -> DataFrame:
    """Return `n_rows` and approximate distinct counts per `period`, plus an 'all' total row.

    Theta sketches keep the 2 ** `log_size` lowest hashes, so they are exact up to that many values
    and are unaffected by duplicates or row order. The total is the union of the period sketches.
    """
    sketches = df.groupBy(period.alias("period"), _sketch_merge_group()).agg(
        count("*").alias("n_rows"),
        *[
            theta_sketch_agg(value, log_size).alias(name)
            for name, value in values.items()
        ],
    )
    zero_total = create_local_df(
        df.sparkSession, [("all", 0)], "period string, n_rows bigint"
    )
    periods = array(col("period").cast("string"), lit("all"))
    exploded = sketches.withColumn("period", explode(periods))
    return (
        exploded.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                theta_sketch_estimate(theta_union_agg(name, log_size)).alias(name)
                for name in values
            ],
        )
    )
