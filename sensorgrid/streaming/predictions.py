"""Sliding-window means per cell over a stream of hourly predictions."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, sequence

from sensorgrid.functions.clock import day_start, local_date
from sensorgrid.operators.keyed import first_per_key
from sensorgrid.operators.neighborhood import CELL_KEY, CELL_TIME_KEY
from sensorgrid.sources.store import Store
from sensorgrid.streaming.batches import BatchMergeLog, for_each_batch

_SUMMARY_SCHEMA = "day date, x int, y int, n_hours bigint, preds double"


def _shift_dates(days: Iterable[date], offsets: range) -> list[date]:
    return sorted({day + timedelta(days=offset) for day in days for offset in offsets})


def maintain_sliding_summary(
    predictions: DataFrame,
    store: Store,
    order: str,
    days: int = 7,
    every: str | None = None,
) -> DataFrame:
    """Maintain `n_hours` and mean `preds` per cell for windows starting at each UTC midnight.

    `predictions` is a stream of `ts`, `x`, `y` and `preds`. Rows are deduplicated by cell and hour,
    keeping the lowest `order`. Incomplete windows are included, and a late prediction updates only
    the windows that contain it. Returns the stored summary by `period_start`.
    """
    table = store.table("sliding_cell_summary", "day")

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_key(df, ["day", *CELL_TIME_KEY], order)

    merge_log = BatchMergeLog(table, deduplicate)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.select(
            local_date("ts", "UTC").alias("day"), *CELL_TIME_KEY, order, "preds"
        )
        batch_days = [day for (day,) in merge_log.record(dated_df, batch_id)]
        affected_start_dates = _shift_dates(batch_days, range(1 - days, 1))
        required_partitions = [
            (day,) for day in _shift_dates(affected_start_dates, range(days))
        ]
        # Pre-aggregate by day so that only daily totals are exploded into the overlapping windows.
        table.overwrite(
            merge_log.read(dated_df.schema, required_partitions)
            .groupBy("day", *CELL_KEY)
            .agg(count("*").alias("n"), F.sum("preds").alias("total"))
            .withColumn("day", explode(sequence(date_sub("day", days - 1), "day")))
            .where(col("day").isin(affected_start_dates))
            .groupBy("day", *CELL_KEY)
            .agg(
                F.sum("n").alias("n_hours"),
                (F.sum("total") / F.sum("n")).alias("preds"),
            )
        )

    for_each_batch(predictions, process_batch, table, every)
    period_start = day_start("day", "UTC").alias("period_start")
    return table.read(_SUMMARY_SCHEMA).select(
        period_start, *CELL_KEY, "n_hours", "preds"
    )
