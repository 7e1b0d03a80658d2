"""Streaming jobs for sensor poll files."""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, min_by, unix_seconds

from sensorgrid.functions.clock import local_date, local_hour
from sensorgrid.plans.ingest.registry import (
    dated_snapshots,
    build_registry_records,
    filter_same_day_reports,
)
from sensorgrid.runtime import materialize, log_metrics
from sensorgrid.scope import STUDY_REGION, Region
from sensorgrid.sources.poll_files import FILE_SCHEMA, decode_poll_files
from sensorgrid.sources.schemas import POLL_DATE
from sensorgrid.sources.store import PartitionedTable, Store
from sensorgrid.sources.tables import (
    MAX_BATCH_BYTES,
    ALL_FILES_OPTIONS,
    read_raw_stream,
)
from sensorgrid.streaming.batches import append_stream, for_each_batch, upsert_stream

UNREADABLE_POLLS_TABLE = "unreadable_polls"

# Deduplication key for reports.
REPORT_COLUMNS = (
    *("sensor_id", "last_seen", "lat", "lon", "device_loc_typ"),
    *("high_reading_flag", "a_h", "hidden"),
)

_ALARM_COLUMNS = ("high_reading_flag", "a_h")
_HOUR_COLUMNS = ("local_date", "local_hour")

# Target reports per task. Reports compress so well that splitting a materialized batch by bytes
# can exhaust a task's memory.
_TASK_REPORTS = 250_000


def _merge_slots(parts: DataFrame) -> DataFrame:
    """Aggregate individual records or partial batch aggregates by sensor and time slot."""
    return parts.groupBy("sensor_id", "ts", *_HOUR_COLUMNS).agg(
        F.sum("n_records").alias("n_records"),
        F.min("record_id").alias("record_id"),
        *[min_by(coord, "record_id").alias(coord) for coord in ("lat", "lon")],
        *[F.max(alarm).eqNullSafe(True).alias(alarm) for alarm in _ALARM_COLUMNS],
    )


def _extract_reports(polls: DataFrame, zone: str) -> DataFrame:
    reports = filter_same_day_reports(polls, zone).withColumn(
        "local_hour", local_hour("last_seen", zone)
    )
    return reports.select(*REPORT_COLUMNS, *_HOUR_COLUMNS)


def unpack_poll_files(
    spark: SparkSession,
    poll_dir: str,
    out_dir: str | None = None,
    *,
    members: Mapping[str, str] | None = None,
    every: str | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Decode incoming poll files into the raw table read by downstream jobs.

    Writes `sensor_snapshots.parquet` in `out_dir`; see `decode_poll_files` for the row format.
    Unreadable files and records are counted and listed with their errors in
    `UNREADABLE_POLLS_TABLE` without affecting the rest of the batch. Record IDs are derived from
    the source file, so replaying a batch does not append duplicates.
    """
    store = Store(spark, out_dir)
    table = store.table("sensor_snapshots.parquet", POLL_DATE)
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    files_df = reader.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, **ALL_FILES_OPTIONS
    ).load(poll_dir)
    decoded_df = decode_poll_files(files_df, members)
    decoded_df = decoded_df.withColumn(POLL_DATE, local_date("poll_ts", region.zone))
    is_valid = col("problem").isNull()
    is_record = col("record_no").isNotNull()
    metric_conditions = {
        "records": is_valid,
        "bad_records": ~is_valid & is_record,
        "bad_files": ~is_record,
    }

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        table.append_new(batch_df.where(is_valid).drop("problem"), ["record_id"])
        errors_df = batch_df.where(~is_valid).select(
            "file_name", "record_no", "problem"
        )
        errors_df = errors_df.withColumn("batch_id", lit(batch_id))
        store.table(UNREADABLE_POLLS_TABLE, "batch_id").overwrite(errors_df)
        counts = batch_df.agg(
            *(count_if(cond).alias(name) for name, cond in metric_conditions.items())
        )
        log_metrics("poll files", **counts.first().asDict())

    for_each_batch(decoded_df, ingest_batch, table, every)
    metadata_cols = ("poll_ts", "record_no", "from_text")
    payload_cols = decoded_df.drop(
        "record_id", "file_name", "problem", POLL_DATE, *metadata_cols
    ).columns
    return table.read(decoded_df.schema).select(*metadata_cols, *payload_cols)


def stream_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Append the flattened records of each incoming poll file to a table, exactly once."""
    table = Store(spark, out_dir).table("live_snapshots", "poll_date")
    records = dated_snapshots(
        read_raw_stream(spark, data_dir, "sensor_snapshots"), region.zone
    )
    append_stream(records, table, every)
    return table.read(records.schema).select(
        *("record_id", "sensor_id", "poll_ts", "last_seen"),
        *("pm2_5_value", "avg_10m", "since_modified_ms"),
    )


def stream_new_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Deduplicate and store same-day reports, which polls repeat until the sensor reports again.

    Each batch is deduplicated against the target table, reading only the affected hourly
    partitions, so polls can arrive arbitrarily late.
    """
    table = Store(spark, out_dir).table("new_reports", *_HOUR_COLUMNS)
    reports = _extract_reports(
        read_raw_stream(spark, data_dir, "sensor_snapshots"), region.zone
    )

    def append_new_reports(batch_df: DataFrame, _: int) -> None:
        table.append_new(batch_df.distinct(), REPORT_COLUMNS)

    for_each_batch(reports, append_new_reports, table, every)
    return table.read(reports.schema).select(*REPORT_COLUMNS)


class _TimelyReportWriter:
    """Appends new reports from batches of raw reports and deduplicated copies flagged `first`.

    The latest report is always stored, so the watermark never exceeds its event time minus `delay`.
    Reports newer than that cutoff are deduplicated by Spark's state store; the rest are checked
    against the table.
    """

    def __init__(self, table: PartitionedTable, delay: timedelta) -> None:
        self._table, self._delay = table, delay
        self._newest: int | None = None

    def append(self, batch_df: DataFrame, _: int) -> None:
        observation = Observation()
        event_seconds = unix_seconds("last_seen")
        # A run's first batch may replay one already written, so check all of it against the table.
        is_timely = lit(False)
        if self._newest is not None:
            is_timely = event_seconds > self._newest - self._delay.total_seconds()
        can_append = is_timely & col("first")
        needs_lookup = ~is_timely & ~col("first")
        counts = count_if(can_append).alias("timely"), count_if(needs_lookup).alias(
            "looked_up"
        )
        batch_df = materialize(batch_df.observe(observation, *counts))
        if num_tasks := math.ceil(observation.get["timely"] / _TASK_REPORTS):
            self._table.append(
                batch_df.where(can_append)
                .drop("first")
                .repartition(num_tasks, *REPORT_COLUMNS)
            )
        if num_tasks := math.ceil(observation.get["looked_up"] / _TASK_REPORTS):
            candidates_df = (
                batch_df.where(needs_lookup)
                .drop("first")
                .repartition(num_tasks, *REPORT_COLUMNS)
            )
            self._table.append_new(candidates_df.distinct(), REPORT_COLUMNS, num_tasks)
        log_metrics("timely reports", **observation.get)
        if self._newest is None:
            batch_df = self._table.read_days(
                "last_seen timestamp", self._table.dates()[-1:]
            )
        (self._newest,) = batch_df.agg(
            greatest(F.max(event_seconds), lit(self._newest))
        ).first()


def stream_timely_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delay: timedelta = timedelta(hours=1),
    batch_bytes: int = MAX_BATCH_BYTES,
    every: str | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Produce the same rows as `stream_new_reports`, with fewer table reads in long-running streams.

    Spark's state store deduplicates reports within the watermark `delay`, then evicts them. Only
    older reports are checked against the table, so late data is never dropped.
    """
    table = Store(spark, out_dir).table("timely_reports", *_HOUR_COLUMNS)
    polls = read_raw_stream(
        spark, data_dir, "sensor_snapshots", batch_bytes=batch_bytes
    )
    reports = _extract_reports(polls, region.zone)
    watermarked_df = reports.withWatermark(
        "last_seen", f"{delay.total_seconds()} seconds"
    )
    deduped_df = watermarked_df.dropDuplicatesWithinWatermark(
        list(REPORT_COLUMNS)
    ).withColumn("first", lit(True))
    combined_df = reports.withColumn("first", lit(False)).union(deduped_df)
    for_each_batch(combined_df, _TimelyReportWriter(table, delay).append, table, every)
    return table.read(reports.schema).select(*REPORT_COLUMNS)


def stream_registry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Upsert each sensor's position, alarms and record count per ten-minute slot."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        slot_cols = {"local_hour": local_hour("ts", region.zone), "n_records": lit(1)}
        return _merge_slots(
            build_registry_records(batch_df, region).withColumns(slot_cols)
        )

    polls = read_raw_stream(spark, data_dir, "sensor_snapshots")
    table = Store(spark, out_dir).table("live_registry", *_HOUR_COLUMNS)
    registry = upsert_stream(polls, table, aggregate_batch, _merge_slots, every)
    return registry.select(
        "sensor_id", "ts", "n_records", "lat", "lon", *_ALARM_COLUMNS
    )
