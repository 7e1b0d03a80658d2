"""Read and parse snapshots of the global sensor list, polled into one file every five minutes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    regexp_extract,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from sensorgrid.functions import ColumnOrName
from sensorgrid.functions.clock import from_epoch, parse_time
from sensorgrid.functions.numbers import finite_or_null, parse_number
from sensorgrid.functions.text import parse_json
from sensorgrid.operators.shaping import evaluate_once
from sensorgrid.scope import Dates
from sensorgrid.sources.schemas import RAW_SCHEMAS
from sensorgrid.sources.tables import add_file_order_index

TEXT_MEASURES = ("pm2_5_value", "temp_f", "humidity", "pressure")

# Output column names for the fields of `stats`: the device-computed moving averages, the time of
# the last update, and the interval since the previous update.
STAT_MEAN_COLUMNS = {
    "v1": "avg_10m",
    "v2": "avg_30m",
    "v3": "avg_1h",
    "v4": "avg_6h",
    "v5": "avg_24h",
    "v6": "avg_1wk",
}
STAT_TIME_COLUMNS = {
    "lastModified": "last_modified_ms",
    "timeSinceModified": "since_modified_ms",
}


def read_poll_files(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    field_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read poll files and explode each file's `results` array into snapshot records.

    `field_map` maps column names to source field names where they differ.
    """
    raw_schema = StructType.fromDDL(RAW_SCHEMAS["sensor_snapshots"])
    fields = [
        field for field in raw_schema if field.name not in ("record_id", "file_name")
    ]
    source_names = {
        field.name: (field_map or {}).get(field.name, field.name) for field in fields
    }
    record_schema = StructType(
        [StructField(source_names[f.name], f.dataType) for f in fields]
    )
    file_schema = StructType([StructField("results", ArrayType(record_schema))])
    polls = (
        spark.read.format(fmt)
        .schema(file_schema)
        .option("multiLine", "true")
        .load(path)
    )
    records = polls.select("_metadata", inline("results").alias(*source_names))
    return add_file_order_index(records, "record_id").select(*raw_schema.names)


def parse_poll_time(file_name: ColumnOrName = "file_name") -> Column:
    """Parse the UTC timestamp from a yyyyMMddHHmm.parquet file name, or return null if invalid."""
    return parse_time(regexp_extract(file_name, r"^(\d{12})\.parquet\z", 1), "packed")


def filter_by_poll_dates(snapshots: DataFrame, dates: Dates, zone: str) -> DataFrame:
    """Filter records by local poll date. File names sort by time, which enables data skipping."""
    start, end = dates.instants(zone)
    if start:
        snapshots = snapshots.where(col("file_name") >= f"{start:%Y%m%d%H%M}")
    if end:
        snapshots = snapshots.where(col("file_name") < f"{end:%Y%m%d%H%M}")
    return snapshots


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """Cast snapshot fields and flatten nested `stats` into columns. Supports streaming DataFrames.

    Rows with unparseable `stats` are kept, with null statistics and `stats_readable` set to false.
    """
    numeric_schema, string_schema = (
        "struct<"
        + ",".join(
            f"{field}:{dtype}" for field in STAT_MEAN_COLUMNS | STAT_TIME_COLUMNS
        )
        + ">"
        for dtype in ("double", "string")
    )

    def cast_stats(stats: Column) -> Column:
        fields = [
            parse_number(stats[field]).alias(field)
            for field in STAT_MEAN_COLUMNS | STAT_TIME_COLUMNS
        ]
        return when(stats.isNotNull(), struct(*fields))

    # A non-numeric field fails the fast typed parse, so fall back to parsing the fields as strings.
    parsed_stats = coalesce(
        parse_json("stats", numeric_schema, python_literals=True),
        transform(
            array(parse_json("stats", string_schema, python_literals=True)), cast_stats
        )[0],
    )
    stats = col("stats")
    return (
        evaluate_once(snapshots, stats=parsed_stats)
        .withColumns(
            {"poll_ts": parse_poll_time(), "last_seen": from_epoch("last_seen")}
            | {name: parse_number(name) for name in TEXT_MEASURES}
            | {
                name: finite_or_null(stats[field])
                for field, name in STAT_MEAN_COLUMNS.items()
            }
            | {
                name: stats[field].try_cast("bigint")
                for field, name in STAT_TIME_COLUMNS.items()
            }
            | {"stats_readable": stats.isNotNull()}
        )
        .drop("stats")
    )
