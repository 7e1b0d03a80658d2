"""Missing-value imputation and scaling based on table statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, floor, lit, mode, struct, when

from sensorgrid.functions.numbers import parse_digits
from sensorgrid.functions.wind import VARIABLE_DIRECTION, range_midpoint
from sensorgrid.operators.keyed import join_lookup


def fill_with_mean(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame, default: float = 0.0
) -> DataFrame:
    """Fill nulls with the column's mean in `fit_on`, or with `default` if the mean is null."""
    means = fit_on.agg(*[coalesce(avg(name), lit(default)) for name in columns]).first()
    return df.fillna(dict(zip(columns, means, strict=True)))


def fill_with_timestamp_mean(
    df: DataFrame,
    columns: Sequence[str],
    fit_on: DataFrame,
    nulls_as_zero: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls with the column's mean over the rows of `fit_on` with the same `ts`.

    For the columns in `nulls_as_zero` the mean counts nulls as 0. The means are aggregated and
    joined back, since a window would put all rows for a timestamp into one task.
    """
    sources = {name: col(name) for name in columns}
    sources |= {name: coalesce(name, lit(0.0)) for name in nulls_as_zero}
    means = fit_on.groupBy("ts").agg(
        *[avg(source).alias(f"_mean_{name}") for name, source in sources.items()]
    )
    filled = {name: coalesce(name, f"_mean_{name}") for name in sources}
    return join_lookup(df, means, ["ts"]).withColumns(filled).select(*df.columns)


def impute_wind(reports: DataFrame, *, circular: bool = False) -> DataFrame:
    """Add a numeric wind `direction` and its imputation `method`, and fill missing speeds.

    Variable wind uses the midpoint of its range, falling back to the mode of all range midpoints.
    Any direction still missing uses the floored mean direction. A missing wind speed is filled with
    the mean, and a missing gust speed with 0.
    """
    midpoint = range_midpoint("variable_wind_info", circular=circular)
    mode_midpoint, mean_speed = reports.agg(
        mode(midpoint, deterministic=True), avg("wind_speed")
    ).first()
    is_variable = col("wind_direction") == VARIABLE_DIRECTION
    rules = {
        "reported": parse_digits("wind_direction"),
        "midpoint": when(is_variable, midpoint),
        "mode": when(is_variable, lit(mode_midpoint).cast("int")),
    }
    resolved_direction = coalesce(*rules.values())
    (mean_direction,) = reports.agg(floor(avg(resolved_direction))).first()
    methods = [
        when(direction.isNotNull(), method) for method, direction in rules.items()
    ]
    return reports.withColumns(
        {
            "direction": coalesce(resolved_direction, lit(mean_direction).cast("int")),
            "method": coalesce(*methods, lit("mean")),
            "wind_speed": coalesce("wind_speed", lit(mean_speed).cast("double")),
            "gust_speed": coalesce("gust_speed", lit(0.0)),
        }
    )


def min_max_scale(df: DataFrame, **values: Column) -> DataFrame:
    """Add each expression as a column min-max scaled to [0, 1]. Constant columns become 0."""
    bounds = df.agg(
        *[struct(F.min(value), F.max(value)) for value in values.values()]
    ).first()
    scaled = {
        name: lit(0.0) if low == high else (value - low) / (high - low)
        for (name, value), (low, high) in zip(values.items(), bounds, strict=True)
    }
    return df.withColumns(scaled)
