"""Build a deliberately corrupted copy of the sample tables. All corruption is synthetic."""

import math
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from sensorgrid import STUDY_REGION
from tests.support import append_raw_file, link_tables

# Columns that are never null in the sources, in addition to each table's first (id) column.
NON_NULLABLE_COLUMNS = {
    "sensor_readings": {"sensor_id", "created_at"},
    "sensor_snapshots": {"sensor_id", "file_name"},
    "feed_payloads": {"sensor_id", "channel", "fetched_at"},
    "weather_lines": {"file_name", "raw_line"},
    "monitor_records": set(),
    "addresses": {"lat", "lon"},
    "emitters": set(),
    "map_requests": {"requested_at"},
    "station_lines": {"raw_line"},
    "zip_areas": set(),
}

_BOX = STUDY_REGION.box
_EDGE_CASE_DOUBLES = [
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    -999.0,
    90.0,
    100.0,
    200.0,
    300.0,
]
_EDGE_CASE_DOUBLES += [_BOX.south, _BOX.north, _BOX.west, _BOX.east]


def _corrupt_value(value, data_type: pa.DataType, rng: Random):
    if pa.types.is_floating(data_type):
        return rng.choice(_EDGE_CASE_DOUBLES)
    if pa.types.is_integer(data_type):
        return rng.choice([0, 1, 2, -999, 2 ** (data_type.bit_width - 1) - 1])
    if pa.types.is_timestamp(data_type):
        return value and value + timedelta(seconds=rng.uniform(-40_000, 4_000))
    text = value or ""
    position = rng.randrange(len(text) + 1)
    noise_char = rng.choice([" ", "\t", "\n", "-", "9", "É", "\U0001f525"])
    garbled = [
        text[:position] + noise_char + text[position + skip :] for skip in (0, 1)
    ]
    return rng.choice(
        [
            "",
            text.upper(),
            text[:position],
            text + noise_char,
            noise_char + text,
            *garbled,
        ]
    )


def write_corrupted_copy(
    source: str, target: Path, seed: int, fraction: float = 0.04
) -> None:
    """Copy the tables, nulling, corrupting or swapping a fraction of values and adding duplicates."""
    rng = Random(seed)
    for name, non_nullable in NON_NULLABLE_COLUMNS.items():
        table = pq.read_table(Path(source) / f"{name}.parquet")
        key, *fields = table.schema
        rows = list({row[key.name]: row for row in table.to_pylist()}.values())
        for field in fields:
            for row in rng.sample(rows, math.ceil(fraction * len(rows))):
                alternatives = [rng.choice(rows)[field.name]] + [None] * (
                    field.name not in non_nullable
                )
                corrupted = _corrupt_value(row[field.name], field.type, rng)
                row[field.name] = rng.choice([corrupted, corrupted, *alternatives])
        if name == "sensor_readings":
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        append_raw_file(target, name, rows)
    link_tables(source, target)
