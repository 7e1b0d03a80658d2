"""Maintain and summarize a rolling seven-day history of hourly predictions per cell."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lit,
    log,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from sensorgrid.functions.arrays import isolation_score
from sensorgrid.functions.clock import DAY_S, HOUR_S
from sensorgrid.operators.neighborhood import (
    CELL_KEY,
    CELL_TIME_KEY,
    aggregate_by_cell,
    convolve,
    aggregate_positive_neighbors,
)
from sensorgrid.operators.profiling import equal_width_histogram
from sensorgrid.operators.shaping import union_all
from sensorgrid.plans.facts.archive import LABEL
from sensorgrid.plans.features.scoring import get_latest_archive_hours
from sensorgrid.plans.geography.terrain import land_cells
from sensorgrid.runtime import run_in_parallel, materialize
from sensorgrid.scope import STUDY_REGION, Region
from sensorgrid.sources.store import Store

HISTORY_TABLE = "prediction_history"
HISTORY_HOURS = 168

# Maximum distance, in cells, at which sensors contribute to a cell's coverage.
COVERAGE_RADIUS = 5

MEAN_COLUMNS = ("preds", "n_neighbors", "lonely_factor")
_N_PARTITIONS = HISTORY_HOURS // 24


def _collect_distinct_hours(df: DataFrame) -> set[int]:
    return {
        epoch_s for (epoch_s,) in df.select(unix_seconds("ts")).distinct().collect()
    }


def get_stored_hours(store: Store, table_name: str = HISTORY_TABLE) -> set[int]:
    """Return the distinct hours in a history table, as epoch seconds."""
    return _collect_distinct_hours(
        store.table(table_name, "weekday").read("ts timestamp")
    )


def merge_history(
    store: Store,
    batch: DataFrame,
    table_name: str = HISTORY_TABLE,
    new_hours: Collection[int] | None = None,
) -> DataFrame:
    """Merge hourly predictions into the stored history, expire old rows and return the history.

    The merge is idempotent: existing rows take precedence for the same cell and hour, so replaying
    a batch writes nothing. If the batch contains only new hours, pass them as `new_hours` to avoid
    evaluating it to find them.

    The history is partitioned by weekday, so a new hour lands in the same partition as the hour it
    expires. Only partitions with new or expired rows are overwritten. A partition left with no
    unexpired rows by a gap in the predictions is emptied.
    """
    table = store.table(table_name, "weekday")
    existing = table.read(batch.schema)
    existing_hours = get_stored_hours(store, table_name)
    if new_hours is None:
        batch = materialize(batch.join(existing, list(CELL_TIME_KEY), "left_anti"))
        new_hours = _collect_distinct_hours(batch)
    cutoff = max([*existing_hours, *new_hours], default=0) - HISTORY_HOURS * HOUR_S
    is_retained = col("ts") > timestamp_seconds(lit(cutoff))

    changed_hours = [hour for hour in new_hours if hour > cutoff]
    changed_hours += [hour for hour in existing_hours if hour <= cutoff]
    if changed_hours:
        weekday = pmod(floor(unix_seconds("ts") / DAY_S), _N_PARTITIONS)
        merged = (
            existing.unionByName(batch)
            .where(is_retained)
            .withColumn("weekday", weekday)
        )
        partitions = {hour // DAY_S % _N_PARTITIONS for hour in changed_hours}
        table.overwrite(
            merged.where(weekday.isin(partitions)),
            [(partition,) for partition in partitions],
        )
    return table.read(batch.schema).where(is_retained)


def _select_cell_centres(cells: DataFrame) -> DataFrame:
    return cells.select(
        *CELL_KEY, col("center_lat").alias("lat"), col("center_lon").alias("lon")
    )


def with_coverage(means: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `robust_lonely`, the distance-weighted sum of `n_neighbors`. It increases with coverage."""
    return convolve(
        materialize(means), "n_neighbors", COVERAGE_RADIUS, "robust_lonely", by
    )


def summarize_history(history: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the centroid, hour count, hourly means and coverage of each scored cell."""
    hourly = history.withColumn("lonely_factor", isolation_score("n_neighbors"))
    means = hourly.groupBy(*CELL_KEY).agg(
        count("*").alias("n_hours"), *[avg(name).alias(name) for name in MEAN_COLUMNS]
    )
    return with_coverage(_select_cell_centres(cells).join(means, list(CELL_KEY)))


def summarize_readings(
    readings: DataFrame, n_hours: int, cells: DataFrame
) -> DataFrame:
    """Summarize each cell using a model-free estimate: the mean of its positive neighbors.

    Hours with no positive neighbors count as an estimate of 0 and an isolation score of 1. They are
    accounted for arithmetically, which avoids a cross join of all cells and hours.
    """
    neighbor_totals = (
        aggregate_positive_neighbors(aggregate_by_cell(readings, LABEL))
        .groupBy(*CELL_KEY)
        .agg(
            F.sum("mean").alias("preds"),
            F.sum("n").alias("n_neighbors"),
            F.sum(isolation_score("n")).alias("lonely_factor"),
            count("*").alias("covered_hours"),
        )
    )
    sums = (
        _select_cell_centres(cells)
        .where(lit(n_hours > 0))
        .join(neighbor_totals, list(CELL_KEY), "left")
        .fillna(0)
    )
    sums = sums.withColumn(
        "lonely_factor", sums.lonely_factor + (n_hours - sums.covered_hours)
    )
    means = sums.withColumns({name: col(name) / n_hours for name in MEAN_COLUMNS})
    return with_coverage(means.drop("covered_hours"))


def read_weekly_summary(
    spark: SparkSession, data_dir: str, region: Region, store: Store | None = None
) -> DataFrame:
    """Run `summarize_readings` on the last archive week. A persistent store enables file pruning."""
    latest_week, cells = run_in_parallel(
        spark,
        lambda: get_latest_archive_hours(
            spark, data_dir, region, HISTORY_HOURS, store=store
        ),
        lambda: land_cells(spark, data_dir, region),
    )
    return summarize_readings(latest_week.readings(), len(latest_week.seconds), cells)


def weekly_cell_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    region: Region = STUDY_REGION
) -> DataFrame:
    """Compute each land cell's mean neighborhood estimate and coverage over the last seven days.

    If `out_dir` is given, the summary is published there and later runs skip older archive files.
    """
    store = Store(spark, out_dir)
    summary = read_weekly_summary(spark, data_dir, region, store)
    return store.publish("weekly_cell_summary", summary) if store.lasting else summary


def prediction_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    n_bins: int = 10,
    region: Region = STUDY_REGION
) -> DataFrame:
    """Build histograms of the weekly cell estimates on linear and log scales."""
    estimates = materialize(
        weekly_cell_summary(spark, data_dir, region=region).select("preds")
    )
    axes = {"linear": col("preds"), "log": log("preds")}
    histograms = [
        equal_width_histogram(estimates, expr, n_bins).select(
            lit(axis).alias("axis"), "*"
        )
        for axis, expr in axes.items()
    ]
    return union_all(*histograms)
