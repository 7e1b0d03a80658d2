"""Table I/O for Parquet, CSV with a header, JSON Lines and plain text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, monotonically_increasing_id, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from sensorgrid.operators.ranking import running_total
from sensorgrid.sources.files import parquet_options
from sensorgrid.sources.schemas import POLL_DATE, RAW_SCHEMAS

# By default, a file stream skips files timestamped more than a week before the newest file.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}
MAX_BATCH_BYTES = 2**36

_PARSE_HEAVY_TABLES = ("feed_payloads", "weather_lines", "monitor_records")

_CSV_DIALECT = {"header": "true", "escape": '"', "timeZone": "UTC"}
_READ_OPTIONS = {
    "parquet": {},
    "json": {"timeZone": "UTC"},
    # Empty fields are null regardless; a custom nullValue preserves a quoted "" as an empty string.
    "csv": _CSV_DIALECT | {"multiLine": "true", "nullValue": "\0"},
}
_WRITE_OPTIONS = {
    "json": {"timeZone": "UTC", "ignoreNullFields": "false"},
    "csv": _CSV_DIALECT
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
}


def _nested_fields(schema: StructType) -> list[StructField]:
    return [
        f for f in schema if isinstance(f.dataType, ArrayType | MapType | StructType)
    ]


def read_table(
    spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet"
) -> DataFrame:
    """Read files with an explicit schema.

    CSV columns are matched by header name, so column order and extra columns such as a saved row
    index are ignored. Nested columns are parsed from the JSON strings written by `write_table`.
    """
    reader = spark.read.format(fmt).options(**_READ_OPTIONS[fmt])
    if fmt != "csv":
        return reader.schema(schema).load(path)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    nested_fields = _nested_fields(schema)
    scalar_types = {
        field.name: field.dataType for field in schema if field not in nested_fields
    }
    header = reader.load(path).columns or schema.names
    file_schema = StructType(
        [StructField(name, scalar_types.get(name, StringType())) for name in header]
    )
    df = reader.schema(file_schema).load(path)
    parsed_cols = {
        field.name: from_json(field.name, field.dataType) for field in nested_fields
    }
    return df.withColumns(parsed_cols).select(*schema.names)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a table to a new directory. For CSV, nested columns are serialized as JSON."""
    if fmt == "csv":
        df = df.withColumns(
            {f.name: to_json(f.name) for f in _nested_fields(df.schema)}
        )
    options = parquet_options(df.schema) if fmt == "parquet" else _WRITE_OPTIONS[fmt]
    df.write.format(fmt).options(**options).save(path)


def read_raw_table(
    spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Read a raw table from the file or directory `name.fmt` in `data_dir`.

    Line-based tables can also be read directly from text files with the format 'txt'.
    """
    path = f"{data_dir}/{name}.{fmt}"
    if fmt == "txt":
        return read_lines(spark, path).select(
            *StructType.fromDDL(RAW_SCHEMAS[name]).names
        )
    df = read_table(spark, path, RAW_SCHEMAS[name], fmt).drop(POLL_DATE)
    return repartition_small_scan(df) if name in _PARSE_HEAVY_TABLES else df


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle; return larger scans unchanged.

    A few megabytes of compressed text take many seconds to parse, but Spark assigns them to one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])


def read_raw_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    fmt: str = "parquet",
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a raw table as a file stream, with a soft limit of `batch_bytes` per micro-batch."""
    reader = (
        spark.readStream.format(fmt)
        .options(**_READ_OPTIONS[fmt])
        .schema(RAW_SCHEMAS[name])
    )
    reader = reader.options(
        maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True, **ALL_FILES_OPTIONS
    )
    # File streams require a directory or a glob; the glob also matches a single-file table.
    return reader.load(f"{data_dir}/{name}[.]{fmt}")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into `line_id`, `file_name` and `raw_line` columns."""
    lines = spark.read.text(path).select(col("value").alias("raw_line"), "_metadata")
    return add_file_order_index(lines, "line_id").select(
        "line_id", "file_name", "raw_line"
    )


def add_file_order_index(df: DataFrame, index_col: str) -> DataFrame:
    """Replace `_metadata` in a freshly read DataFrame with `file_name` and a 1-based row index.

    Rows are numbered by file name, then by position in the file, regardless of input splits.
    """
    order_cols = ["file_name", "_path", "_split", "_row"]
    position_df = df.withColumns(
        {
            "file_name": col("_metadata.file_name"),
            "_path": col("_metadata.file_path"),
            "_split": col("_metadata.file_block_start"),
            "_row": monotonically_increasing_id(),
        }
    ).drop("_metadata")
    indexed_df = running_total(position_df, order_cols).withColumnRenamed(
        "running", index_col
    )
    return indexed_df.drop("total", *order_cols[1:])
