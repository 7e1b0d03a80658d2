"""Running totals, ranks and exact quantiles that avoid a single-partition global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    floor,
    lit,
    rank,
    spark_partition_id,
    when,
)

from sensorgrid.functions import ColumnOrName
from sensorgrid.functions.numbers import is_finite
from sensorgrid.runtime import materialize


def running_total(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    weight: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `running`, the cumulative sum of `weight` including the current row, and `total`.

    Without a `weight`, `running` is a 1-based row number. `by` defines groups that are totalled
    separately; they should be few and large, with non-null keys. Rows are range-partitioned by
    `order`, summed within each partition, and offset by the sums of the preceding partitions.
    """
    amount = col(weight) if weight else lit(1)
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    group_window = Window.partitionBy(*by)
    preceding_sum = F.sum("_sum").over(group_window.orderBy("_range")) - col("_sum")
    # One row per range and group: bounded by the number of shuffle partitions, not by the data.
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(F.sum(amount).alias("_sum"))
        .select(
            *by,
            "_range",
            preceding_sum.alias("_earlier"),
            F.sum("_sum").over(group_window).alias("total")
        )
    )
    running_window = Window.partitionBy(*by, "_range").orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned.join(broadcast(offsets), [*by, "_range"])
        .withColumn("running", col("_earlier") + F.sum(amount).over(running_window))
        .select(*df.columns, "running", "total")
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return `column_name` and an array of `quantiles` for each column that has a finite value.

    Quantiles are interpolated linearly at the zero-based position probability * (n - 1). Spark's
    `percentile` collects all distinct values in one task; here they stay range-partitioned.
    """
    values = df.select([col(name).cast("double") for name in columns])
    counts = (
        values.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .where(is_finite("value"))
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("running") > position, col("value")))

    def quantile(probability: float) -> Column:
        position = (col("total") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    cumulative_counts = running_total(counts, ["value"], "count", by=["column_name"])
    quantiles = array([quantile(probability) for probability in probabilities])
    return cumulative_counts.groupBy("column_name").agg(quantiles.alias("quantiles"))


def trim_above_quantile(
    df: DataFrame, value_col: str, probability: float, fit_on: DataFrame | None = None
) -> DataFrame:
    """Keep rows strictly below a quantile of `fit_on` (default `df`) and add it as `cutoff`."""
    quantile_row = exact_quantiles(
        df if fit_on is None else fit_on, [value_col], [probability]
    ).first()
    cutoff = lit(quantile_row["quantiles"][0] if quantile_row else None).cast("double")
    return df.where(col(value_col) < cutoff).withColumn("cutoff", cutoff)


def average_rank(value_col: str) -> Column:
    """Return the 1-based rank by descending value; ties get the floor of their mean rank.

    This uses an unpartitioned window, so it is meant for small tables such as a model's features.
    """
    desc_window = Window.orderBy(desc(value_col))
    return floor((rank().over(desc_window) + count("*").over(desc_window)) / 2).cast(
        "int"
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered in `rank_col`.

    Each task applies the limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)
