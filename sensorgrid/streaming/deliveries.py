"""Streaming ingestion of monitor records."""

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.clock import local_date
from sensorgrid.operators.keyed import first_per_key
from sensorgrid.scope import STUDY_REGION, Region
from sensorgrid.sources.monitors import HOUR_KEY, deduplicate_monitor_hours
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_stream
from sensorgrid.streaming.batches import upsert_stream


def stream_monitors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fmt: str = "parquet",
    every: str | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Upsert hourly monitor records by event-time month, keeping the lowest `record_id` per key.

    Months are subpartitioned by day so that an hourly update does not rewrite a whole month.
    """

    def build_hourly_records(batch_df: DataFrame) -> DataFrame:
        hourly_df = deduplicate_monitor_hours(batch_df, region.zone)
        return hourly_df.withColumn("local_date", local_date("ts", region.zone))

    def deduplicate_records(hourly_df: DataFrame) -> DataFrame:
        return first_per_key(hourly_df, HOUR_KEY, "record_id")

    records = read_raw_stream(spark, data_dir, "monitor_records", fmt)
    table = Store(spark, out_dir).table(
        "live_monitor_hours", "local_month", "local_date"
    )
    result_df = upsert_stream(
        records, table, build_hourly_records, deduplicate_records, every
    )
    return result_df.select(
        *HOUR_KEY, "record_id", "local_month", "concentration", "aqi"
    )
