"""Spark runtime utilities: session setup, shared scratch storage and concurrent job execution."""

import logging
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from itertools import chain
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorgrid.sources import files

log = logging.getLogger("sensorgrid")

BROADCAST_SETTING = "spark.sensorgrid.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    ARROW_BATCH_SETTING: "100000",
}

# Task output is buffered in memory up to this size, then spills to a temporary file.
_HELD_BYTES = 64 * 2**20
_SMALL_BATCH_BYTES = 2**20

ArrowBatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_conf_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("sensorgrid")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum bytes an operator may broadcast before falling back to a shuffle."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


class _PickleByValue:
    """Wrapper that serializes a value with its class definitions and unpickles as that value."""

    def __init__(self, value: Any) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an instance of a class from this package. The caller must check its size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Operators pass this count explicitly before a step that multiplies rows. Otherwise adaptive
    query execution would see only the small input and coalesce it into too few partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def override_conf(
    spark: SparkSession, setting: str, value: str = "true"
) -> Iterator[None]:
    """Override a session setting, restoring it when the last concurrent caller exits."""
    with _conf_overrides_lock:
        ref_count, original = _conf_overrides.get((spark, setting)) or (
            0,
            spark.conf.get(setting),
        )
        _conf_overrides[spark, setting] = ref_count + 1, original
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original = _conf_overrides.pop((spark, setting))
            if ref_count > 1:
                _conf_overrides[spark, setting] = ref_count - 1, original
            else:
                spark.conf.set(setting, original)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches to the size of one or two large rows, such as packed arrays.

    Spark copies each batch several times when sending it to Python, which is cheap as long as the
    batch fits in the CPU cache.
    """
    return override_conf(spark, ARROW_BYTES_SETTING, str(_SMALL_BATCH_BYTES))


def with_buffered_input(step: ArrowBatchFunction) -> ArrowBatchFunction:
    """Wrap a `mapInArrow` function to buffer its output until it has consumed all its input.

    Input and output share one socket. If both are large, a worker can block on a write while its
    input backs up, and the task can deadlock once the buffers are full in both directions.
    """

    def run_buffered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = step(batches)
        if (first_batch := next(results, None)) is None:
            return
        with tempfile.SpooledTemporaryFile(_HELD_BYTES) as buffer:
            with pa.ipc.new_stream(buffer, first_batch.schema) as writer:
                for batch in chain([first_batch], results):
                    writer.write_batch(batch)
            buffer.seek(0)
            yield from pa.ipc.open_stream(buffer)

    return run_buffered


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorgrid-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/sensorgrid-{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, scope: ExitStack | None = None) -> DataFrame:
    """Write `df` to Parquet under the checkpoint directory and read it back.

    This truncates the lineage in a way that survives executor loss and allows column pruning
    downstream. The files are deleted when `scope` closes if one is given, otherwise when the
    enclosing `scratch_scope` closes or, failing that, when the application exits.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "step")
    try:
        df.write.options(**files.parquet_options(df.schema)).parquet(scratch_dir)
    finally:
        if scope := scope or _scratch_scope.get():
            scope.callback(files.delete_scratch_dir, spark, scratch_dir)
        else:
            files.delete_on_exit(spark, scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


class IterationCheckpointer(ExitStack):
    """Checkpoints the state of an iterative algorithm, keeping only the latest checkpoint."""

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, then delete the previous checkpoint, which `df` may depend on."""
        with self.pop_all():
            return materialize(df, self)


@contextmanager
def scratch_scope() -> Iterator[ExitStack]:
    """Delete the tables that `materialize` creates inside this context when it exits.

    Call `pop_all` on the yielded stack to transfer ownership of the tables instead.
    """
    with ExitStack() as scope:
        token = _scratch_scope.set(scope)
        try:
            yield scope
        finally:
            _scratch_scope.reset(token)


def run_in_parallel(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. settings or coefficients) as a local relation in the plan."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def log_metrics(subject: str, **figures: Any) -> None:
    """Log job metrics, attaching them to the log record as `subject` and `figures` for handlers."""
    message = ", ".join(f"{name}={value}" for name, value in figures.items())
    log.info("%s: %s", subject, message, extra={"subject": subject, "figures": figures})
