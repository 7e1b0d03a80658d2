"""Clean and deduplicate hourly records from regulatory monitors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sensorgrid.functions.clock import floor_time, local_date, year_month
from sensorgrid.functions.geo import is_valid_position
from sensorgrid.functions.numbers import nullify_missing_codes
from sensorgrid.functions.text import normalize_name
from sensorgrid.operators.keyed import first_per_key

HOUR_KEY = ("site", "pollutant", "ts")
MEASURES = ("concentration", "raw_concentration", "aqi", "category")

# Sentinel values that monitors report for missing data.
MISSING_CODES = (-999,)


def clean_monitor_records(records: DataFrame, zone: str) -> DataFrame:
    """Keep records with a site, valid position, pollutant and timestamp, and set sentinels to null.

    Sites are keyed by normalized name, so matching is case-insensitive.
    """
    ts = floor_time("utc", 60)
    valid = records.where(is_valid_position()).dropna(
        subset=["site_name", "pollutant", "utc"]
    )
    return valid.select(
        normalize_name("site_name").alias("site"),
        "pollutant",
        ts.alias("ts"),
        year_month(local_date(ts, zone)).alias("local_month"),
        "record_id",
        "lat",
        "lon",
        *[
            nullify_missing_codes(col(name), MISSING_CODES).alias(name)
            for name in MEASURES
        ],
        "unit",
        "agency_name",
        "full_aqs_code",
        "intl_aqs_code",
    )


def deduplicate_monitor_hours(records: DataFrame, zone: str) -> DataFrame:
    """Return the first cleaned record, by `record_id`, for each site, pollutant and hour."""
    return first_per_key(clean_monitor_records(records, zone), HOUR_KEY, "record_id")
