"""Micro-batch helpers that keep results correct for arbitrarily late data.

Watermarks bound Spark's state by dropping late rows, but these sources can arrive days late.
State is therefore kept in partitioned storage: each batch is reduced and merged into a log, and
the affected partitions are rebuilt from that log. A batch replayed after a restart sees the same
prior log state and rebuilds the same partitions.
"""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, col, lit, max_by
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sensorgrid.runtime import materialize, create_empty_df, scratch_scope
from sensorgrid.scope import Dates
from sensorgrid.sources.files import exists, parquet_options
from sensorgrid.sources.store import PartitionValues, PartitionedTable


def _run_stream(
    writer: DataStreamWriter, table: PartitionedTable, trigger_interval: str | None
) -> None:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{table.path}.progress")
    writer.trigger(**trigger).start().awaitTermination()


def append_stream(
    stream: DataFrame, table: PartitionedTable, trigger_interval: str | None
) -> None:
    """Append a stream to a table with exactly-once semantics, using Spark's built-in file sink."""
    writer = stream.writeStream.format("parquet").options(
        **parquet_options(stream.schema)
    )
    _run_stream(
        writer.option("path", table.path).partitionBy(*table.by),
        table,
        trigger_interval,
    )


def for_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    table: PartitionedTable,
    trigger_interval: str | None,
    mode: str = "append",
) -> None:
    """Call `batch_fn` with each micro-batch and its ID, storing the checkpoint next to `table`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(batch_df, batch_id)

    _run_stream(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        table,
        trigger_interval,
    )


class BatchMergeLog:
    """A partitioned log of the merged entries from all batches, stored next to the target table.

    Each partition is double-buffered across two `side` directories. A batch reads the newer side
    and writes the other, so the state needed to replay that batch is never overwritten.
    `merge_fn` reduces entries to fewer rows with the same schema and must accept its own output.
    """

    def __init__(
        self,
        table: PartitionedTable,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        if exists(table.spark, f"{table.path}.log"):
            raise ValueError(
                f"{table.path} was logged batch by batch; stream into a new folder"
            )
        self._by, self._merge = table.by, merge_fn
        self._sides = PartitionedTable(
            table.spark, f"{table.path}.merged", (*table.by, "side")
        )

    def record(self, entries: DataFrame, batch_id: int) -> list[PartitionValues]:
        """Merge a batch into the log and return the affected partitions."""
        new_df = materialize(entries)
        partitions = [
            tuple(partition)
            for partition in new_df.select(*self._by).distinct().collect()
        ]
        previous_sides = self._newest_sides(partitions, col("batch_id") < batch_id)
        merged_df = self._merge(
            new_df.unionByName(self._sides.read(new_df.schema, previous_sides))
        )
        side_0_labels = [
            _partition_label(map(lit, partition))
            for *partition, side in previous_sides
            if side == 0
        ]
        side = _partition_label(map(col, self._by)).isin(side_0_labels).cast("int")
        self._sides.overwrite(
            merged_df.withColumns({"side": side, "batch_id": lit(batch_id)})
        )
        return partitions

    def read(
        self, schema: StructType, partitions: Iterable[PartitionValues]
    ) -> DataFrame:
        """Read the latest merged entries for the given partitions."""
        return self._sides.read(schema, self._newest_sides(partitions, lit(True)))

    def dates(self) -> list[date]:
        """Return the dates that have entries."""
        return self._sides.dates()

    def _newest_sides(
        self, partitions: Iterable[PartitionValues], batch_filter: Column
    ) -> list[PartitionValues]:
        """Return each logged partition with the side of its latest batch matching `batch_filter`."""
        partition_ddl = ", ".join(f"{name} string" for name in self._by)
        log_df = self._sides.read(
            f"{partition_ddl}, side int, batch_id int", partitions
        ).where(batch_filter)
        latest_df = log_df.groupBy(*self._by).agg(max_by("side", "batch_id"))
        return [tuple(row) for row in latest_df.collect()]


def _partition_label(partition_values: Iterable[Column]) -> Column:
    return array_join(
        array(*(value.cast("string") for value in partition_values)), "/", ""
    )


class ParsedSourceCache:
    """A parsed copy of a source whose timestamps are embedded in text, for pruning by local date.

    Constructing the cache parses all files that arrived since the last run, whatever their dates.
    Rows are also partitioned by batch ID, which identifies new data and makes replays idempotent.
    """

    def __init__(
        self,
        stream: DataFrame,
        parse_fn: Callable[[DataFrame], DataFrame],
        table: PartitionedTable,
    ) -> None:
        self._entries = PartitionedTable(
            table.spark, f"{table.path}.log", (*table.by, "batch_id")
        )
        self._schema = parse_fn(stream).schema

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._entries.overwrite(
                parse_fn(batch_df).withColumn("batch_id", lit(batch_id))
            )

        for_each_batch(stream, write_batch, table, None)

    def dates(self) -> list[date]:
        """Return the dates that have cached rows."""
        return self._entries.dates()

    def on(self, dates: Dates) -> DataFrame:
        """Read the cached rows for a date range."""
        return self._entries.read_dates(self._schema, dates)

    def of_days(self, days: Iterable[date]) -> DataFrame:
        """Read the cached rows for the given days."""
        return self._entries.read_days(self._schema, days)

    def except_batches(self, excluded_ids: Iterable[int | str]) -> DataFrame:
        """Read cached rows with their `batch_id`, pruning the partitions of excluded batches."""
        df = self._entries.read(
            StructType(list(self._schema)).add("batch_id", "integer")
        )
        return df.where(~col("batch_id").isin(list(map(int, excluded_ids))))


def upsert_stream(
    stream: DataFrame,
    table: PartitionedTable,
    reduce_fn: Callable[[DataFrame], DataFrame],
    merge_fn: Callable[[DataFrame], DataFrame],
    trigger_interval: str | None,
) -> DataFrame:
    """Upsert a stream into a table whose partitions can be rebuilt independently, and read it back.

    `reduce_fn` converts a batch to rows in the table's schema, and `merge_fn` merges them by key.
    """
    merge_log = BatchMergeLog(table, merge_fn)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries = reduce_fn(batch_df)
        table.overwrite(
            merge_log.read(entries.schema, merge_log.record(entries, batch_id))
        )

    for_each_batch(stream, upsert_batch, table, trigger_interval)
    return table.read(
        merge_fn(reduce_fn(create_empty_df(table.spark, stream.schema))).schema
    )
