"""Detect stale date partitions with late-arriving data, regardless of which job wrote them.

Detection compares file modification times, so it needs no ledger and skips older raw files. It
misses files that keep an earlier modification time or land while a partition is being built. The
ledger used by `load_night` has neither limitation.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)

from sensorgrid.operators.shaping import union_all
from sensorgrid.plans.ingest.monitors import extract_pm25_deliveries
from sensorgrid.plans.ingest.registry import build_registry_records
from sensorgrid.plans.ingest.weather import parse_dated_reports
from sensorgrid.runtime import create_empty_df, create_local_df
from sensorgrid.scope import Dates, Region
from sensorgrid.sources.feeds import explode_feed_entries, parse_payloads
from sensorgrid.sources.schemas import RAW_SCHEMAS
from sensorgrid.sources.store import PartitionedTable

_SCHEMA = "local_date date, source string, n_deliveries bigint, last_landed timestamp"


def newer_deliveries(
    data_dir: str, table: PartitionedTable, region: Region, dates: Dates
) -> DataFrame:
    """Find valid deliveries that landed after their date partition was written.

    Returns the count (`n_deliveries`) and latest arrival time (`last_landed`) per stored
    `local_date` and raw `source`. Up-to-date partitions are omitted.
    """
    spark, zone = table.spark, region.zone
    stored_dates = [day for day in table.dates() if day in dates]
    if not stored_dates:
        return create_empty_df(spark, _SCHEMA)
    write_times = (
        table.written_at(stored_dates)
        .select("local_date", unix_micros("written_at"))
        .collect()
    )
    write_times_df = create_local_df(
        spark, write_times, "local_date date, written bigint"
    )
    earliest_write = timestamp_micros(
        lit(min((micros for _, micros in write_times), default=0))
    )

    def parse_feed_entries(payloads_df: DataFrame) -> DataFrame:
        return explode_feed_entries(parse_payloads(payloads_df), zone).select(
            "local_date", "arrival.fetch_id"
        )

    sources = {
        "feed_payloads": ("fetch_id", parse_feed_entries),
        "sensor_snapshots": (
            "record_id",
            partial(build_registry_records, region=region),
        ),
        "weather_lines": ("line_id", partial(parse_dated_reports, zone=zone)),
        "monitor_records": ("record_id", partial(extract_pm25_deliveries, zone=zone)),
    }
    landed_at = col("_metadata.file_modification_time")
    delivery_dfs = []
    for name, (id_col, parse_fn) in sources.items():
        raw_df = spark.read.schema(RAW_SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )
        new_df = raw_df.where(landed_at > earliest_write)
        parsed_df = parse_fn(new_df).select("local_date", id_col).distinct()
        parsed_df = parsed_df.join(
            new_df.select(id_col, landed_at.alias("landed")), id_col
        )
        delivery_dfs.append(
            parsed_df.select("local_date", lit(name).alias("source"), "landed")
        )
    return (
        union_all(*delivery_dfs)
        .join(broadcast(write_times_df), "local_date")
        .where(unix_micros("landed") > col("written"))
        .groupBy("local_date", "source")
        .agg(count("*").alias("n_deliveries"), F.max("landed").alias("last_landed"))
    )
