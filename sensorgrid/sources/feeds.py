"""Parse feed API responses: JSON bodies with a sensor's entries for one of two channels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from sensorgrid.functions.clock import floor_time, local_date, parse_time
from sensorgrid.functions.numbers import parse_number
from sensorgrid.functions.text import parse_json
from sensorgrid.operators.shaping import evaluate_once

# Measure names for an entry's field1 to field8, by channel.
CHANNEL_MEASURES = {
    "secondary": (
        "um0_3",
        "um0_5",
        "um1_0",
        "um2_5",
        "um5_0",
        "um10_0",
        "pm1_0",
        "pm10_0",
    ),
    "primary": (
        "pm1_0_atm",
        "pm2_5_atm",
        "pm10_0_atm",
        "uptime",
        "rssi",
        "temperature",
        "humidity",
        "pm2_5_cf_1",
    ),
}
MEASURES = CHANNEL_MEASURES["secondary"] + CHANNEL_MEASURES["primary"]

_FIELDS = tuple(f"field{number}" for number in range(1, 9))
_ENTRY_SCHEMA = (
    "struct<created_at:string," + ",".join(f"{field}:string" for field in _FIELDS) + ">"
)


def is_http_ok() -> Column:
    """Check whether the response has HTTP status 200."""
    return col("http_status").eqNullSafe(200)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Replace `body` with a parsed `entries` array, or null for a failed or malformed response."""
    typed = parse_json("body", f"struct<feeds:array<{_ENTRY_SCHEMA}>>")["feeds"]
    # A single non-object element fails the typed parse, so fall back to parsing entry by entry.
    untyped = parse_json("body", "struct<feeds:array<string>>")["feeds"]
    entries = coalesce(
        typed, transform(untyped, lambda entry: from_json(entry, _ENTRY_SCHEMA))
    )
    return evaluate_once(payloads, entries=when(is_http_ok(), entries)).drop("body")


def explode_feed_entries(parsed_payloads: DataFrame, zone: str) -> DataFrame:
    """Return one row per entry with a valid timestamp.

    Each row has `ts` truncated to the minute, the raw `fields` and an `arrival` ordering key.
    """
    entries = parsed_payloads.where(col("channel").isin(*CHANNEL_MEASURES)).select(
        *(
            "sensor_id",
            "channel",
            "fetch_id",
            local_date("fetched_at", zone).alias("fetched_on"),
        ),
        posexplode("entries").alias("place", "entry"),
    )
    timestamped = evaluate_once(
        entries, created_at=parse_time("entry.created_at", "iso")
    )
    return timestamped.where(col("created_at").isNotNull()).select(
        "sensor_id",
        floor_time("created_at", 1).alias("ts"),
        local_date("created_at", zone).alias("local_date"),
        "channel",
        "fetched_on",
        struct("fetch_id", "place").alias("arrival"),
        struct(*[f"entry.{field}" for field in _FIELDS]).alias("fields"),
    )


def merge_channels(entries: DataFrame) -> DataFrame:
    """Merge the latest entry from each channel into one reading per sensor and minute.

    Readings without a particle (secondary) channel entry are dropped. A single aggregation handles
    both channels, which deduplicates overlapping fetches before the shuffle and avoids a join.
    """
    latest_entries = entries.groupBy("sensor_id", "ts", "local_date").agg(
        *[
            max_by("fields", when(col("channel") == channel, col("arrival"))).alias(
                channel
            )
            for channel in CHANNEL_MEASURES
        ]
    )
    measure_cols = [
        parse_number(f"{channel}.{field}").alias(name)
        for channel, names in CHANNEL_MEASURES.items()
        for field, name in zip(_FIELDS, names, strict=True)
    ]
    readings = latest_entries.where(col("secondary").isNotNull())
    return readings.select("sensor_id", "ts", "local_date", *measure_cols)
