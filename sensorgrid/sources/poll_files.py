"""Decode the service's raw poll files: Parquet files with their records in a `results` column.

Some files store records as structs and others as Python dict literals. No single schema covers
both, and Spark's reader fails on corrupt files, so each file is opened in a task and its format is
detected from its content. Each file holds one poll of the sensor list, which bounds its size.
"""

import ast
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    shiftleft,
    substring_index,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sensorgrid.sources.schemas import RAW_SCHEMAS
from sensorgrid.sources.snapshots import parse_poll_time

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_DECODE_ERRORS = (
    *(pa.ArrowException, OSError, KeyError, SyntaxError, ValueError, TypeError),
    *(OverflowError, RecursionError, MemoryError),
)


class _NanInfTransformer(ast.NodeTransformer):
    """Converts `nan` and `inf` to constants, since Python prints them as names, not literals."""

    def visit(self, node: ast.AST) -> ast.AST:
        is_name = isinstance(node, ast.Name)
        return ast.Constant(float(node.id)) if is_name else self.generic_visit(node)


def _extract_fields(record: str | dict | None, names: Sequence[str]) -> dict:
    """Extract the named fields from a dict or dict literal string. Missing fields are None."""
    if isinstance(record, str):
        tree = ast.parse(record.strip(), mode="eval")
        try:
            record = ast.literal_eval(tree)
        except ValueError:
            record = ast.literal_eval(_NanInfTransformer().visit(tree))
    if not isinstance(record, dict):
        raise TypeError(f"a record cannot be a {type(record).__name__}")
    return {name: record.get(name) for name in names}


def _conform_to_schema(
    records: pa.Array, dtype: pa.StructType, names: Sequence[str]
) -> pa.Array:
    """Cast the source fields in `names` to the fields of `dtype`, using null for missing ones."""
    arrays = dict(zip(records.type.names, records.flatten()))
    nulls = pa.nulls(len(records))
    fields = [
        arrays.get(name, nulls).cast(field.type) for name, field in zip(names, dtype)
    ]
    return pa.StructArray.from_arrays(fields, fields=list(dtype))


def _convert_records(
    results: pa.Array, dtype: pa.StructType, names: Sequence[str]
) -> Iterator[tuple[pa.Array, str | None]]:
    """Yield (typed records, error) chunks in order, bisecting on failure to isolate bad records."""
    try:
        records = results
        if results.null_count or not pa.types.is_struct(results.type):
            records = pa.array(
                [_extract_fields(record, names) for record in results.to_pylist()]
            )
        yield _conform_to_schema(records, dtype, names), None
    except _DECODE_ERRORS as error:
        if len(results) == 1:
            yield pa.nulls(1, dtype), ascii(error)
        else:
            for half in (results[: len(results) // 2], results[len(results) // 2 :]):
                yield from _convert_records(half, dtype, names)


def _read_results(content: pa.Buffer) -> pa.Array:
    """Read a Parquet file's `results` column, flattening it if it is a list column."""
    parquet_file = pq.ParquetFile(pa.BufferReader(content))
    results = parquet_file.read(["results"], use_threads=False)[
        "results"
    ].combine_chunks()
    is_list = pa.types.is_list(results.type) or pa.types.is_large_list(results.type)
    return results.flatten() if is_list else results


def decode_poll_files(
    files: DataFrame, field_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Decode `FILE_SCHEMA` rows into `sensor_snapshots` records. Supports streaming DataFrames.

    Adds the file's `poll_ts`, a 1-based `record_no`, a `from_text` flag and a `problem` column.
    `problem` is null unless a record cannot be parsed or cast, or the file is corrupt or not named
    yyyyMMddHHmm.parquet. File-level errors have a null `record_no`. `record_id` combines the poll
    minute and record number, so it increases with time and is deterministic across runs.
    `field_map` maps column names to source field names where they differ.
    """
    raw_schema = StructType.fromDDL(RAW_SCHEMAS["sensor_snapshots"])
    record_schema = StructType(
        [f for f in raw_schema if f.name not in ("record_id", "file_name")]
    )
    names = [(field_map or {}).get(name, name) for name in record_schema.names]
    schema = "file_name string, record_no int, from_text boolean, problem string"
    schema = StructType.fromDDL(schema).add("record", record_schema)
    dtype = to_arrow_type(record_schema)
    arrow_schema = pa.schema(to_arrow_type(schema))

    def decode_file(file_name: str, content: pa.Scalar) -> list:
        try:
            if not content.is_valid:
                raise ValueError("the name tells no time of polling")
            results = _read_results(content.as_buffer())
        except _DECODE_ERRORS as error:
            return [[file_name], [None], [None], [ascii(error)], pa.nulls(1, dtype)]
        n = len(results)
        chunks = list(_convert_records(results, dtype, names)) if len(results) else []
        errors = [message for records, message in chunks for _ in range(len(records))]
        records = pa.concat_arrays(
            [pa.nulls(0, dtype), *(records for records, _ in chunks)]
        )
        from_text = not pa.types.is_struct(results.type)
        return [
            [file_name] * n,
            list(range(1, n + 1)),
            [from_text] * n,
            errors,
            records,
        ]

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch[0].to_pylist(), batch[1], strict=True):
                yield pa.record_batch(
                    decode_file(file_name, content), schema=arrow_schema
                )

    named_files = files.withColumn("file_name", substring_index("path", "/", -1))
    content = when(parse_poll_time().isNotNull(), col("content")).alias("content")
    decoded = named_files.select("file_name", content).mapInArrow(
        decode_batches, schema
    )
    epoch_minute = floor(unix_seconds("poll_ts") / 60)
    return (
        decoded.select("*", "record.*", parse_poll_time().alias("poll_ts"))
        .withColumn("record_id", shiftleft(epoch_minute, 31) + col("record_no"))
        .select(*raw_schema.names, "poll_ts", "record_no", "from_text", "problem")
    )
