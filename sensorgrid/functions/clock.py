"""Date and time expressions. Timestamps are UTC; no result depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    dayofweek,
    expr,
    floor,
    from_utc_timestamp,
    get,
    lit,
    lpad,
    month,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    translate,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from sensorgrid.functions import ColumnOrName, column

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400

# Length of the time slots in which sensors report and readings are compared.
SLOT_MINUTES = 10

# Epoch seconds of 0001-01-02 and 9999-12-30, between which every zone has a four-digit year.
_EPOCH_RANGE = (-62135510400, 253402128000)

# Supported timestamp formats, as (validation regex, Spark datetime pattern).
_TIME_FORMATS = {
    "packed": (r"^\d{12}\z", "yyyyMMddHHmm"),
    "slashed": (r"^\d{4}/\d\d/\d\dT\d\d:\d\d\z", "yyyy/MM/dd'T'HH:mm"),
    "iso": (r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
}

# The four six-hour periods of a day, starting at midnight.
_DAY_PARTS = ("night", "morning", "afternoon", "evening")


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the supported range."""
    return timestamp_seconds(
        when(column(seconds).between(*_EPOCH_RANGE), column(seconds))
    )


def parse_time(text: ColumnOrName, fmt: str, zone: str = "UTC") -> Column:
    """Parse a 'packed', 'slashed' or 'iso' string as local time in `zone`; null if invalid."""
    regex, pattern = _TIME_FORMATS[fmt]
    with_offset = when(column(text).rlike(regex), concat(text, lit(" Z")))
    ts = try_to_timestamp(with_offset, lit(f"{pattern} X"))
    return ts if zone == "UTC" else to_utc_timestamp(ts, zone)


def format_time(ts: ColumnOrName, fmt: str, zone: str = "UTC") -> Column:
    """Format a timestamp as a 'packed', 'slashed' or 'iso' string in the local time of `zone`."""
    # Avoid Spark's formatter, which uses the session time zone and is affected by its DST gaps.
    local_str = to_local(ts, zone).cast("string")
    if fmt == "iso":
        return concat(replace(local_str, lit(" "), lit("T")), lit("Z"))
    separators = {"packed": "", "slashed": "/T:"}[fmt]
    return translate(substring(local_str, 1, 16), "- :", separators)


def to_numeric_time(ts: ColumnOrName, zone: str) -> Column:
    """Return the local time in `zone` as a yyyyMMddHHmm integer."""
    day = local_date(ts, zone)
    second = pmod(_local_epoch_seconds(ts, zone), DAY_S)
    digits = year(day).cast("bigint")
    for part in (month(day), F.day(day), second / HOUR_S, second % HOUR_S / MINUTE_S):
        digits = digits * 100 + floor(part)
    return digits


def floor_time(ts: ColumnOrName, minutes: int) -> Column:
    """Round a timestamp down to a multiple of `minutes`."""
    seconds = unix_seconds(ts)
    return timestamp_seconds(seconds - pmod(seconds, minutes * MINUTE_S))


def add_minutes(ts: ColumnOrName, minutes: Column | int) -> Column:
    """Add elapsed minutes to a timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(ts) + lit(minutes).cast("bigint") * 60_000_000)


def is_on_the_hour(ts: ColumnOrName) -> Column:
    """Check whether a timestamp falls exactly on the hour."""
    return unix_micros(ts) % (HOUR_S * 1_000_000) == 0


def slot_number(ts: ColumnOrName, minutes: int = SLOT_MINUTES) -> Column:
    """Return the number of whole time slots between the epoch and a timestamp."""
    return floor(unix_seconds(ts) / (minutes * MINUTE_S))


def minutes_since(ts: ColumnOrName, origin: datetime) -> Column:
    """Return the signed number of minutes since `origin`, which must be timezone-aware."""
    return floor((unix_seconds(ts) - int(origin.timestamp())) / MINUTE_S)


def _local_epoch_seconds(ts: ColumnOrName, zone: str) -> Column:
    return unix_seconds(from_utc_timestamp(ts, zone))


def to_local(ts: ColumnOrName, zone: str) -> Column:
    """Convert a timestamp to local time in `zone`, as a TIMESTAMP_NTZ with second precision."""
    return timestamp_add(
        "SECOND", _local_epoch_seconds(ts, zone), expr("TIMESTAMP_NTZ'1970-01-01'")
    )


def local_date(ts: ColumnOrName, zone: str) -> Column:
    """Return the local date of a timestamp in `zone`."""
    return date_from_unix_date(
        floor(_local_epoch_seconds(ts, zone) / DAY_S).cast("int")
    )


def local_hour(ts: ColumnOrName, zone: str) -> Column:
    """Return the local hour (0 to 23) of a timestamp in `zone`."""
    return floor(pmod(_local_epoch_seconds(ts, zone), DAY_S) / HOUR_S).cast("int")


def day_start(day: ColumnOrName, zone: str) -> Column:
    """Return the timestamp at which a date begins in `zone`."""
    return to_utc_timestamp(
        timestamp_seconds(unix_date(day).cast("bigint") * DAY_S), zone
    )


def year_month(day: ColumnOrName) -> Column:
    """Format a date as yyyyMM."""
    return lpad((year(day) * 100 + month(day)).cast("string"), 6, "0")


def weekday(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def day_type(day: ColumnOrName) -> Column:
    """Classify a date as 'Weekend' or 'Weekday'."""
    is_weekend = weekday(day).isin(0, 6)
    return when(is_weekend, "Weekend").when(~is_weekend, "Weekday")


def time_of_day(hour: ColumnOrName) -> Column:
    """Map hours 0 to 23 to 'night', 'morning', 'afternoon' or 'evening', and others to 'other'."""
    day_part = get(lit(list(_DAY_PARTS)), floor(column(hour) / 6).cast("int"))
    return coalesce(day_part, lit("other"))
