"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorgrid import plain_sql
from sensorgrid.sources.schemas import RAW_SCHEMAS
from sensorgrid.sources.store import PartitionedTable


def utc(text: str) -> datetime:
    """Parse a naive ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(collect_rows(df))


def make_raw_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named raw schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[name]))
    )


def append_raw_file(
    data_dir: Path, name: str, rows: Sequence[Mapping] | pa.Table
) -> None:
    """Append one Parquet file to a raw table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_raw_table(name, rows)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def list_parquet_files(directory: str | Path) -> set[Path]:
    """List Parquet files recursively. Spark file names are unique, so rewrites change the set."""
    return set(Path(directory).rglob("*.parquet"))


def link_tables(source_dir: str, data_dir: Path) -> None:
    """Symlink any raw tables missing from `data_dir` to those in `source_dir`."""
    for name in RAW_SCHEMAS:
        table_path = data_dir / f"{name}.parquet"
        if not table_path.exists():
            table_path.symlink_to(Path(source_dir) / table_path.name)


@contextmanager
def temporary_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override Spark session settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def prefetch_job_results(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `run_job` for the `job` parameter of each selected test using the calling fixture.

    On small tables a job mostly waits on short stages, so concurrency improves CPU utilisation.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(run_job, job)
        for job in (test.callspec.params["job"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


def fail_after_next_write(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make the next batch fail after writing data but before checkpointing its progress."""
    original_write = PartitionedTable._write

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(PartitionedTable, "_write", write_then_fail)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final once an action has run on `df` itself."""
    return df._jdf.queryExecution().executedPlan().toString()


class ReferenceSql:
    """Run the reference SQL in DuckDB over a directory of raw tables, caching each file's result."""

    def __init__(self, data_dir: str | Path) -> None:
        self.connection = duckdb.connect(config={"temp_directory": ""})
        self.connection.execute("SET TimeZone = 'UTC'")
        self.computed = set()
        for name in RAW_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                self.connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )

    def query(self, sql: str) -> pa.Table:
        """Run a query, first materialising any SQL files it references as tables."""
        for name in plain_sql.inputs(sql):
            if name not in self.computed:
                self.connection.execute(
                    f"CREATE TABLE {name} AS {plain_sql.text(name)}"
                )
                self.computed.add(name)
        return self.connection.sql(sql).to_arrow_table()

    def redefine(self, name: str, sql: str) -> None:
        """Override a SQL file with a query. The file must not have been materialised yet."""
        self.connection.register(name, self.query(sql))
        self.computed.add(name)

    def result(self, name: str) -> pa.Table:
        """Return the result of the named SQL file."""
        return self.query(f"SELECT * FROM {name}")


def _normalize_type(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list<{dtype.value_type}>"
    return "instant" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error does not reorder rows."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order and float differences of about 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} for {expected.num_rows} rows"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=2e-9, err_msg=name
            )
        else:
            assert actual_col.cast(expected_col.type).equals(
                expected_col
            ), f"values differ in {name}"
