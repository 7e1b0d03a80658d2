"""Data quality reports on the raw sources: failures, duplicates and missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    lit,
    size,
    sort_array,
    when,
)

from sensorgrid.functions.clock import local_date
from sensorgrid.operators.profiling import (
    audit_key_uniqueness,
    profile_column_usage,
    count_nulls,
)
from sensorgrid.operators.shaping import union_all
from sensorgrid.plans.facts.live import read_facts
from sensorgrid.plans.ingest.weather import get_latest_station_positions
from sensorgrid.scope import ALL_DATES, STUDY_REGION, Dates, Region
from sensorgrid.sources.feeds import is_http_ok, parse_payloads
from sensorgrid.sources.monitors import deduplicate_monitor_hours
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_table
from sensorgrid.sources.weather import parse_catalog, parse_reports

OPTIONAL_WIND_FIELDS = (
    "gust_speed",
    "report_modifier",
    "variable_wind_info",
    "wind_direction",
    "wind_speed",
)
MONITORED_FACT_COLUMNS = (
    *("um2_5", "temperature", "humidity", "high_reading_flag", "city"),
    *("wind_direction", "wind_speed", "gust_speed", "monitor_pm25", "aqi"),
)

# Audit name -> (raw table, join key columns).
AUDITED_KEYS = {
    "reading_entry": ("sensor_readings", ["entry_id"]),
    "reading_time": ("sensor_readings", ["sensor_id", "created_at"]),
    "poll_sensor": ("sensor_snapshots", ["file_name", "sensor_id"]),
    "monitor_hour": ("monitor_records", ["site_name", "pollutant", "utc"]),
    "address_position": ("addresses", ["lat", "lon"]),
}


def pollutants_per_site(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """List the pollutants measured at each regulatory site."""
    monitor_hours = deduplicate_monitor_hours(
        read_raw_table(spark, data_dir, "monitor_records"), region.zone
    )
    pollutants = sort_array(collect_set("pollutant"))
    return monitor_hours.groupBy("site").agg(
        array_join(pollutants, ",").alias("pollutants"),
        size(pollutants).cast("bigint").alias("n_pollutants"),
        F.count("*").alias("n_records"),
    )


def weather_file_report(
    spark: SparkSession, data_dir: str, *, fmt: str = "parquet"
) -> DataFrame:
    """Summarize each wind file: lines read and rejected, report categories and record lengths."""
    is_report = col("is_report")
    conditions = {
        "n_rejected": ~is_report,
        "n_gusts": is_report & col("gusts"),
        "n_variable": is_report & col("variable_winds"),
        "n_no_wind": is_report & ~col("wind_data"),
        "n_maintenance": is_report & col("sys_maint_reqd"),
    }
    counts = {"n_lines": F.count("*")} | {
        name: count_if(cond) for name, cond in conditions.items()
    }
    return (
        parse_reports(read_raw_table(spark, data_dir, "weather_lines", fmt))
        .groupBy("file_name", when(is_report, col("rec_length")).alias("length"))
        .agg(*[count.alias(name) for name, count in counts.items()])
        .groupBy("file_name")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.count("length").alias("n_lengths"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
    )


def weather_field_usage(
    spark: SparkSession, data_dir: str, *, fmt: str = "parquet"
) -> DataFrame:
    """Count wind reports by number of fields and list the optional fields each group populates."""
    reports = parse_reports(
        read_raw_table(spark, data_dir, "weather_lines", fmt)
    ).where("is_report")
    usage = profile_column_usage(reports, OPTIONAL_WIND_FIELDS, by=["num_fields"])
    return usage.withColumnRenamed("n_rows", "n_lines")


def reports_per_station(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Count wind reports per station, noting whether the wind table can use them or why not."""
    reports = parse_reports(read_raw_table(spark, data_dir, "weather_lines")).where(
        "is_report"
    )
    counts = reports.groupBy("wban_number").agg(
        F.count("*").alias("n_reports"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    positions = get_latest_station_positions(
        parse_catalog(read_raw_table(spark, data_dir, "station_lines"))
    )
    status = (
        when(col("lat").isNull(), "not in catalogue")
        .when(region.weather_box.holds(), "used")
        .otherwise("outside region")
    )
    return counts.join(positions, "wban_number", "left").withColumn("status", status)


def feed_fetch_report(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Count feed requests per day and channel, with failures broken down by cause."""
    is_parsed = col("entries").isNotNull()
    return (
        parse_payloads(read_raw_table(spark, data_dir, "feed_payloads"))
        .groupBy(local_date("fetched_at", region.zone).alias("fetch_date"), "channel")
        .agg(
            F.count("*").alias("n_tried"),
            count_distinct("sensor_id").alias("n_sensors"),
            count_if(~is_http_ok()).alias("n_http_failed"),
            count_if(is_http_ok() & ~is_parsed).alias("n_bad_body"),
            count_if(is_parsed).alias("n_good"),
            F.sum(coalesce(array_size("entries"), lit(0))).alias("n_entries"),
        )
    )


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and distinct join key counts per source to catch duplicates that fan out joins."""
    audit_inputs = {
        audit_name: (read_raw_table(spark, data_dir, table), key_columns)
        for audit_name, (table, key_columns) in AUDITED_KEYS.items()
    }
    catalog = parse_catalog(read_raw_table(spark, data_dir, "station_lines"))
    audit_inputs["station_number"] = (catalog, ["wban_number"])
    audits = [
        audit_key_uniqueness(df, key_columns).select(
            lit(audit_name).alias("audit"), "*"
        )
        for audit_name, (df, key_columns) in audit_inputs.items()
    ]
    return union_all(*audits)


def fact_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION
) -> DataFrame:
    """Count nulls in the fact table per day and monitored column."""
    facts = read_facts(data_dir, Store(spark), region, dates)
    return count_nulls(facts, MONITORED_FACT_COLUMNS, ["local_date"])
