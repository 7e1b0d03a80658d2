"""Trailing seven-day maps for each day, updated incrementally from streamed hourly predictions.

Weekly totals are sums of daily totals, so Spark's state holds only one-day windows per cell and
evicts them once the watermark has passed. Each window collects its hourly rows into a set, so
duplicates have no effect. A late prediction for an evicted day is still included: only that day is
recomputed from the landed files.
"""

import math
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    date_add,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_seconds,
    window,
)

from sensorgrid.functions.arrays import isolation_score
from sensorgrid.functions.clock import day_start, local_date
from sensorgrid.operators.keyed import first_per_key
from sensorgrid.operators.neighborhood import CELL_KEY, CELL_TIME_KEY
from sensorgrid.operators.shaping import union_all
from sensorgrid.plans.features.scoring import ScoringHours, build_scoring_features
from sensorgrid.plans.modelling.trees import production_model
from sensorgrid.plans.siting.network import (
    hourly_predictions,
    read_shared_stations,
    stored_static_features,
)
from sensorgrid.plans.siting.summary import (
    HISTORY_HOURS,
    MEAN_COLUMNS,
    merge_history,
    with_coverage,
)
from sensorgrid.runtime import run_in_parallel, materialize, log_metrics
from sensorgrid.scope import ALL_DATES, STUDY_REGION, Dates, Region
from sensorgrid.sources.store import PartitionedTable, Store
from sensorgrid.sources.tables import ALL_FILES_OPTIONS, read_raw_table
from sensorgrid.streaming.batches import for_each_batch

LANDED_PREDICTIONS_SCHEMA = (
    "ts timestamp, x int, y int, preds double, n_neighbors int, day date"
)
STREAMED_HISTORY_TABLE = "streamed_prediction_history"

_HISTORY_DAYS = HISTORY_HOURS // 24
_TOTALS_SCHEMA = "x int, y int, n_hours bigint, preds double, n_neighbors double, lonely_factor double"


def get_landed_predictions_table(store: Store) -> PartitionedTable:
    """Return the table that hourly predictions are appended to, partitioned by UTC `day`."""
    return store.table("hourly_predictions", "day")


def aggregate_daily_totals(predictions: DataFrame) -> DataFrame:
    """Compute `n_hours` and metric sums per cell and UTC `day`, for batch or streaming input.

    Duplicate predictions for an hour resolve to the lowest value, regardless of arrival order.
    """
    sorted_hours = sort_array(collect_set(struct("ts", "preds", "n_neighbors"))).alias(
        "all"
    )
    windows = predictions.groupBy(window("ts", "1 day"), *CELL_KEY).agg(sorted_hours)
    deduplicated_hours = F.filter(
        "all", lambda hour, i: ~hour.ts.eqNullSafe(get("all", i - 1).ts)
    )

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    neighbor_counts = col("hours.n_neighbors")
    return windows.withColumn("hours", deduplicated_hours).select(
        *CELL_KEY,
        size("hours").cast("bigint").alias("n_hours"),
        sum_array(col("hours.preds")).alias("preds"),
        sum_array(neighbor_counts).alias("n_neighbors"),
        sum_array(transform(neighbor_counts, isolation_score)).alias("lonely_factor"),
        local_date("window.start", "UTC").alias("day"),
    )


def _shift_dates(days: Iterable[date], offsets: range) -> set[date]:
    return {day + timedelta(days=offset) for day in days for offset in offsets}


class _WeeklyMapUpdater:
    """Maintains the daily totals and the weekly maps, which end at UTC midnight on `end_date`."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.totals = store.table("daily_cell_totals", "day")
        self.maps = store.table("weekly_maps", "end_date")

    def update(self, batch_df: DataFrame, _: int) -> None:
        """Process a micro-batch where each row is a `prediction` or a cell's new daily `total`."""
        batch_df = materialize(batch_df)
        predictions, totals = (
            batch_df.dropna(subset=row_type).select(f"{row_type}.*")
            for row_type in ("prediction", "total")
        )
        day_rows = (
            batch_df.select("prediction.day", "total.day")
            .toDF("seen", "open")
            .distinct()
            .collect()
        )
        affected_days = {row.seen for row in day_rows} - {None}
        late_days = affected_days - {row.open for row in day_rows}
        log_metrics(
            "weekly maps",
            days=sorted(map(str, affected_days)),
            late=sorted(map(str, late_days)),
        )
        if not affected_days:
            return

        def refresh_totals_and_maps() -> None:
            recomputed = aggregate_daily_totals(
                get_landed_predictions_table(self.store).read_days(
                    LANDED_PREDICTIONS_SCHEMA, late_days
                )
            )
            stored = self.totals.read_days(totals.schema, affected_days - late_days)
            unchanged = stored.join(totals, ["day", *CELL_KEY], "left_anti")
            self.totals.overwrite(union_all(totals, unchanged, recomputed))
            self._redraw(affected_days)

        deduplicated = first_per_key(
            predictions.drop("day"), CELL_TIME_KEY, struct("preds", "n_neighbors")
        )
        run_in_parallel(
            self.store.spark,
            refresh_totals_and_maps,
            lambda: merge_history(self.store, deduplicated, STREAMED_HISTORY_TABLE),
        )

    def _redraw(self, affected_days: set[date]) -> None:
        """Rewrite the maps that cover an affected day, and write any that are due but missing."""
        days = self.totals.dates()
        end_offsets = range(1, _HISTORY_DAYS + 1)
        due_end_dates = {
            end
            for end in _shift_dates(days, end_offsets)
            if end <= days[-1] + timedelta(days=1)
        }
        end_dates = due_end_dates & _shift_dates(
            affected_days, end_offsets
        ) | due_end_dates - set(self.maps.dates())
        totals = self.totals.read_days(
            f"{_TOTALS_SCHEMA}, day date",
            _shift_dates(end_dates, range(-_HISTORY_DAYS, 0)),
        )
        window_end = explode(
            sequence(date_add("day", 1), date_add("day", _HISTORY_DAYS))
        )
        windowed_totals = totals.withColumn("end_date", window_end).where(
            col("end_date").isin(end_dates)
        )
        means = windowed_totals.groupBy("end_date", *CELL_KEY).agg(
            F.sum("n_hours").alias("n_hours"),
            *((F.sum(name) / F.sum("n_hours")).alias(name) for name in MEAN_COLUMNS),
        )
        self.maps.overwrite(with_coverage(means, by=["end_date"]))


def maintain_weekly_maps(
    store: Store,
    files_per_batch: int = 1000,
    lateness: str = "1 day",
    every: str | None = None,
) -> DataFrame:
    """Stream the store's landed predictions into its weekly maps and return them by `period_end`.

    There is one map per UTC midnight, up to the first midnight after the latest prediction. Each
    covers the cells with predictions in the preceding 168 hours. `lateness` is the watermark delay:
    a day stays in Spark's state until the stream is that far past its end. It affects the cost of
    late rows but not the results. The latest 168 hours are also kept in a separate history table.
    """
    landed_table = get_landed_predictions_table(store)
    updater = _WeeklyMapUpdater(store)
    if landed_table.dates():
        reader = store.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, **ALL_FILES_OPTIONS
        )
        stream = reader.schema(LANDED_PREDICTIONS_SCHEMA).parquet(landed_table.path)
        combined_stream = union_all(
            stream.select(struct("*").alias("prediction")),
            aggregate_daily_totals(stream.withWatermark("ts", lateness)).select(
                struct("*").alias("total")
            ),
        )
        for_each_batch(
            combined_stream, updater.update, updater.maps, every, mode="update"
        )
    maps = updater.maps.read(f"end_date date, {_TOTALS_SCHEMA}, robust_lonely double")
    return maps.select(
        day_start("end_date", "UTC").alias("period_end"), *maps.columns[1:]
    )


def _land_archive_predictions(
    data_dir: str, store: Store, region: Region, dates: Dates, days_per_batch: int
) -> None:
    """Score the archive hours that have not fully landed, and append them in date order."""
    spark = store.spark
    landed_table = get_landed_predictions_table(store)
    shared_stations = read_shared_stations(data_dir, store, region)

    def build_model_input() -> tuple[ScoringHours, DataFrame]:
        archive = read_raw_table(spark, data_dir, "sensor_readings")
        hours = ScoringHours.of_archive(archive, region).on(dates)
        static_features, stations = stored_static_features(
            spark, data_dir, store, region, hours.dates, shared_stations
        )
        stored = landed_table.read_days(
            LANDED_PREDICTIONS_SCHEMA, map(_epoch_to_utc_date, hours.seconds)
        )
        complete_hours_df = (
            stored.groupBy(unix_seconds("ts"))
            .count()
            .where(col("count") >= static_features.count())
        )
        complete_hours = dict(complete_hours_df.collect())
        hours = hours.where(lambda second: second not in complete_hours)
        return hours, build_scoring_features(static_features, stations, hours)

    model, (hours, features) = run_in_parallel(
        spark,
        lambda: production_model(spark, data_dir, store, region, shared_stations),
        build_model_input,
    )
    log_metrics("scoring", new_hours=len(hours.seconds))
    scored = materialize(
        hourly_predictions(model, features).withColumn("day", local_date("ts", "UTC"))
    )
    for days in batched(
        sorted(set(map(_epoch_to_utc_date, hours.seconds))), days_per_batch
    ):
        landed_table.append(
            scored.where(col("day").isin(*days)).hint("rebalance", "day")
        )


def _epoch_to_utc_date(second: int) -> date:
    return datetime.fromtimestamp(second, UTC).date()


def stream_weekly_maps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    days_per_batch: int = 4,
    every: str | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Land the production model's hourly predictions and update the trailing seven-day maps.

    The model and the static features are loaded from `out_dir`, or built if missing.
    """
    store = Store(spark, out_dir)
    _land_archive_predictions(data_dir, store, region, dates, days_per_batch)
    landed_table = get_landed_predictions_table(store)
    files_per_day = len(
        landed_table.read(LANDED_PREDICTIONS_SCHEMA).inputFiles()
    ) / max(len(landed_table.dates()), 1)
    return maintain_weekly_maps(
        store, math.ceil(days_per_batch * files_per_day), every=every
    )
