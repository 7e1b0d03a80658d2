"""Parsers for weather station text files: five-minute wind reports and the station catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substr,
    substring,
    trim,
    try_element_at,
    try_to_date,
    when,
)

from sensorgrid.functions.clock import parse_time
from sensorgrid.functions.wind import VARIABLE_DIRECTION
from sensorgrid.operators.shaping import evaluate_once

# Stations use standard time all year (no DST).
STATION_UTC_OFFSET = "-08:00"

# In order: a report's first token (station number and call sign), the end of its second token
# (timestamp, record length and date), and a wind direction range such as 140V210.
_STATION_PATTERN = r"(?s)^\d{5}."
_HEADER_PATTERN = r"(\d{12})(\d{3})\d\d/\d\d/\d\d\z"
_WIND_RANGE_PATTERN = r"^\d{3}V\d{3}\z"

# Catalog line format: code, station number, descriptor, lat, lon, elevation, begin and end dates.
_SIGNED_NUMBER_PATTERN = r"[+-](?:\d+(?:\.\d*)?|\.\d+)"
_CATALOG_START_PATTERN = r"^[A-Za-z0-9]{6} \d{5}"
_CATALOG_END_PATTERN = rf" {_SIGNED_NUMBER_PATTERN} +{_SIGNED_NUMBER_PATTERN} +{_SIGNED_NUMBER_PATTERN} +\d{{8}} +\d{{8}} *\z"


def _get_token(index: Column | int) -> Column:
    return get("tokens", index)


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def _parse_knots(start: int) -> Column:
    digits = substring("wind", start, 2)
    return when(digits.rlike(r"^\d\d\z"), digits.try_cast("double"))


def parse_reports(
    lines: DataFrame, station_zone: str = STATION_UTC_OFFSET
) -> DataFrame:
    """Parse each line into wind report columns, flagging valid reports with `is_report`.

    A report has six header tokens, an optional modifier such as AUTO or COR, and an optional wind
    token such as 17012G21KT, which may be followed by a direction range. A trailing $ means
    maintenance is required.
    """
    # Split on a single space to avoid compiling a regex for every line.
    tokens = array_remove(split(regexp_replace("raw_line", r"[\t-\r]", " "), " "), "")
    has_modifier = ~_get_token(6).rlike("KT|SM")
    wind_index = when(has_modifier, 7).otherwise(6)
    has_wind = _get_token(wind_index).contains("KT")
    next_token = _get_token(wind_index + 1)
    reports = evaluate_once(
        evaluate_once(lines, tokens=tokens),
        ts=parse_time(
            regexp_extract(_get_token(1), _HEADER_PATTERN, 1), "packed", station_zone
        ),
        report_modifier=when(has_modifier, _get_token(6)),
        wind=when(has_wind, _get_token(wind_index)),
        variable_wind_info=when(
            has_wind & next_token.rlike(_WIND_RANGE_PATTERN), next_token
        ),
    )
    direction = substring("wind", 1, 3)
    has_gusts = _null_to_false(substring("wind", 6, 1) == "G")
    has_header = (
        (size("tokens") >= 6)
        & _get_token(0).rlike(_STATION_PATTERN)
        & col("ts").isNotNull()
    )
    fields = {
        "is_report": _null_to_false(has_header),
        "wban_number": substring(_get_token(0), 1, 5),
        "call_sign": substr(_get_token(0), lit(6)),
        "rec_length": regexp_extract(_get_token(1), _HEADER_PATTERN, 2).try_cast("int"),
        "interval": _get_token(3),
        "zulu_time": _get_token(5),
        "wind_data": col("wind").isNotNull(),
        "wind_direction": direction,
        "wind_speed": _parse_knots(4),
        "gusts": has_gusts,
        "gust_speed": when(has_gusts, _parse_knots(7)),
        "variable_winds": _null_to_false(
            col("variable_wind_info").isNotNull() | (direction == VARIABLE_DIRECTION)
        ),
        "sys_maint_reqd": _null_to_false(try_element_at("tokens", lit(-1)) == "$"),
        "num_fields": size("tokens"),
    }
    return reports.withColumns(fields).drop("tokens", "wind")


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse each catalog data line into a row, skipping the preamble and incomplete lines."""
    suffix = regexp_extract("raw_line", _CATALOG_END_PATTERN, 0)
    candidates_df = evaluate_once(
        lines.where(col("raw_line").rlike(_CATALOG_START_PATTERN)), ending=suffix
    )
    parsed_df = evaluate_once(
        candidates_df.where(col("ending") != "").withColumn(
            "tokens", split(trim("ending"), " +")
        ),
        begin_date=try_to_date(_get_token(3), "yyyyMMdd"),
        end_date=try_to_date(_get_token(4), "yyyyMMdd"),
    )
    descriptor = substr("raw_line", lit(13), length("raw_line") - length("ending") - 12)
    return parsed_df.dropna(subset=["begin_date", "end_date"]).select(
        "line_id",
        substring("raw_line", 1, 6).alias("usaf"),
        substring("raw_line", 8, 5).alias("wban_number"),
        trim(descriptor).alias("descriptor"),
        _get_token(0).try_cast("double").alias("lat"),
        _get_token(1).try_cast("double").alias("lon"),
        _get_token(2).try_cast("double").alias("elev_m"),
        "begin_date",
        "end_date",
    )
