"""Ingest weather station text files into the station catalogue and the daily wind table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct, when, year

from sensorgrid.functions.clock import local_date
from sensorgrid.operators.imputation import impute_wind
from sensorgrid.operators.keyed import first_per_key, last_per_key
from sensorgrid.runtime import materialize
from sensorgrid.scope import ALL_DATES, STUDY_REGION, Dates, Region
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_stream, read_raw_table
from sensorgrid.sources.weather import parse_catalog, parse_reports
from sensorgrid.streaming.batches import ParsedSourceCache

DAILY_WIND_TABLE = "wind"
WIND_COLUMNS = (
    "report_modifier",
    "wind_data",
    "wind_direction",
    "wind_speed",
    "gusts",
    "gust_speed",
    "variable_winds",
    "variable_wind_info",
    "sys_maint_reqd",
)
REPORT_DETAILS = ("interval", "zulu_time", "rec_length", "num_fields")

_REPORT_KEY = ("wban_number", "ts", "local_date")
_LINEAGE_COLUMNS = ("file_name", "line_id")


def get_latest_station_positions(catalog: DataFrame) -> DataFrame:
    """Return each station's latest position by end date, breaking ties by lowest `line_id`."""
    latest = last_per_key(catalog, ["wban_number"], struct("end_date", -col("line_id")))
    return latest.select("wban_number", "lat", "lon")


def parse_dated_reports(lines: DataFrame, zone: str) -> DataFrame:
    """Parse the valid reports and add their `local_date`.

    Reports with wind data but no parseable speed are dropped, so they never supersede earlier ones.
    """
    is_wind_valid = ~col("wind_data") | col("wind_speed").isNotNull()
    return (
        parse_reports(lines)
        .where(col("is_report") & is_wind_valid)
        .withColumn("local_date", local_date("ts", zone))
        .select(
            *_REPORT_KEY, "call_sign", *WIND_COLUMNS, *REPORT_DETAILS, *_LINEAGE_COLUMNS
        )
    )


def build_wind_table(
    reports: DataFrame, station_lines: DataFrame, region: Region
) -> DataFrame:
    """Keep the last report per station and timestamp, joined to the region's station positions."""
    latest = last_per_key(reports, _REPORT_KEY, "line_id")
    stations = get_latest_station_positions(parse_catalog(station_lines)).where(
        region.weather_box.holds()
    )
    # Safe to broadcast: station numbers have five digits, so there are at most 100,000 narrow rows.
    return latest.join(broadcast(stations), "wban_number").select(
        *_REPORT_KEY, "lat", "lon", *reports.drop(*_REPORT_KEY).columns
    )


def ingest_wind_reports(data_dir: str, store: Store, zone: str) -> ParsedSourceCache:
    """Return a cache of the reports from all landed lines, partitioned by report date."""
    return ParsedSourceCache(
        read_raw_stream(store.spark, data_dir, "weather_lines"),
        partial(parse_dated_reports, zone=zone),
        store.table("wind_reports", "local_date"),
    )


def _read_reports(
    spark: SparkSession,
    data_dir: str,
    zone: str,
    dates: Dates,
    store: Store | None,
    fmt: str,
) -> DataFrame:
    """Read the parsed reports for `dates`. A persistent store avoids reparsing other dates."""
    if store and store.lasting and dates != ALL_DATES and fmt == "parquet":
        return ingest_wind_reports(data_dir, store, zone).on(dates)
    return parse_dated_reports(
        read_raw_table(spark, data_dir, "weather_lines", fmt), zone
    ).where(dates.hold())


def read_wind(
    spark: SparkSession,
    data_dir: str,
    region: Region,
    dates: Dates = ALL_DATES,
    store: Store | None = None,
) -> DataFrame:
    """Build the wind table from the raw tables in `data_dir`."""
    reports = _read_reports(spark, data_dir, region.zone, dates, store, "parquet")
    return build_wind_table(
        reports, read_raw_table(spark, data_dir, "station_lines"), region
    )


def upsert_wind(store: Store, wind: DataFrame) -> DataFrame:
    """Upsert wind rows, replacing those loaded from the same source files for the same dates.

    In summer a monthly file extends one hour into the next local date, so a partition can contain
    rows from files outside this load. Those rows are preserved. Returns all stored rows for the
    affected dates.
    """
    table = store.table(DAILY_WIND_TABLE, "local_date")
    if table.dates():
        wind = materialize(wind)
        existing = table.read(
            wind.schema, wind.select("local_date").distinct().collect()
        )
        other_file_rows = existing.join(
            wind.select("file_name").distinct(), "file_name", "left_anti"
        )
        wind = last_per_key(
            wind.unionByName(other_file_rows),
            _REPORT_KEY,
            struct("line_id", "file_name"),
        )
    return table.replace(wind)


def parse_weather_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fmt: str = "parquet",
) -> DataFrame:
    """Parse wind reports from a table or 'txt' files and quarantine malformed lines."""
    header_columns = (
        "line_id",
        "file_name",
        "wban_number",
        "call_sign",
        "ts",
        "rec_length",
    )
    parsed = parse_reports(read_raw_table(spark, data_dir, "weather_lines", fmt))
    malformed_line = when(~col("is_report"), col("raw_line")).alias("raw_line")
    parsed = materialize(
        parsed.select(
            *header_columns, *WIND_COLUMNS, "num_fields", "is_report", malformed_line
        )
    )
    rejected = parsed.where(~col("is_report")).select(
        "line_id", "file_name", "raw_line"
    )
    Store(spark, out_dir).publish("rejected_weather_lines", rejected)
    return parsed.where("is_report").drop("is_report", "raw_line")


def load_station_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fmt: str = "parquet",
) -> DataFrame:
    """Parse the station catalogue and publish its codes, positions and service dates."""
    catalog = parse_catalog(read_raw_table(spark, data_dir, "station_lines", fmt))
    return Store(spark, out_dir).publish("station_catalog", catalog)


def daily_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    call_signs: Sequence[str] | None = None,
    fmt: str = "parquet",
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Write the region's wind reports with station positions, partitioned by date.

    Corrections replace earlier reports. Files can be loaded together or separately, in any order
    and more than once; see `upsert_wind`.
    """
    store = Store(spark, out_dir)
    reports = _read_reports(spark, data_dir, region.zone, dates, store, fmt)
    if call_signs is not None:
        reports = reports.where(col("call_sign").isin(*call_signs))
    catalog = read_raw_table(spark, data_dir, "station_lines", fmt)
    return upsert_wind(store, build_wind_table(reports, catalog, region)).drop(
        *REPORT_DETAILS, *_LINEAGE_COLUMNS
    )


def active_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = (2019, 2020),
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Return the stations in the region's bounding box whose service end date falls in `years`."""
    catalog = parse_catalog(read_raw_table(spark, data_dir, "station_lines"))
    active = catalog.where(region.box.holds(edges=True) & year("end_date").isin(*years))
    stations = first_per_key(active, ["wban_number"], "line_id")
    return stations.select("wban_number", "descriptor", "lat", "lon", "end_date")


def impute_variable_wind(
    spark: SparkSession,
    data_dir: str,
    *,
    circular: bool = False,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Impute numeric values for variable and missing winds so a linear model can use them."""
    wind = read_wind(spark, data_dir, region).select("wban_number", "ts", *WIND_COLUMNS)
    imputed = impute_wind(materialize(wind), circular=circular)
    return imputed.select(
        "wban_number", "ts", "direction", "method", "wind_speed", "gust_speed"
    )
