"""Storage for job outputs: time-partitioned tables and versioned artifacts.

Both assume a single writer and can safely be rewritten after an interrupted run.
"""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct
from pyspark.sql.types import StructType

from sensorgrid.functions.geo import z_order
from sensorgrid.runtime import new_scratch_path, materialize, create_empty_df
from sensorgrid.scope import Dates
from sensorgrid.sources import files
from sensorgrid.sources.tables import read_table, write_table

# Each task writes one file per table partition it holds. Set this to 'true' for runs spanning
# hundreds of partitions to get fewer, larger files at the cost of an extra shuffle.
REPARTITION_WRITES_SETTING = "spark.sensorgrid.regroupWrites"

# Values of a table's partition columns, or a prefix of them. Partitions are time-based, so their
# cardinality is bounded.
PartitionValues = tuple

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION_PATTERN = re.compile(r"v\d{6}")
_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class PartitionedTable:
    """A compressed Parquet table partitioned by time, such as local date or month.

    With `by_place`, rows in each file are Z-ordered by location. Row groups and pages then cover
    small areas, so bounding-box queries can skip most of them using Parquet statistics.
    """

    spark: SparkSession
    path: str
    by: tuple[str, ...]
    by_place: bool = False

    def read(
        self, schema: StructType | str, partitions: Iterable[PartitionValues] = ((),)
    ) -> DataFrame:
        """Read the whole table, or list and read only the given partitions."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        requested_paths = sorted({self._folder(partition) for partition in partitions})
        existing_paths = [
            path for path in requested_paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*schema.names)

    def dates(self) -> list[date]:
        """Return the start date of each daily or monthly partition, using only directory names."""
        return list(self._periods_by_start())

    def read_dates(self, schema: StructType | str, dates: Dates) -> DataFrame:
        """Read only the daily or monthly partitions that overlap a date range."""
        date_range = dates.whole_months() if self.by[0] == "local_month" else dates
        partitions = self._periods_by_start().items()
        return self.read(
            schema,
            [partition for start, partition in partitions if start in date_range],
        )

    def read_days(self, schema: StructType | str, days: Iterable[date]) -> DataFrame:
        """Read the given days from a table partitioned by date, or by month and date."""
        return self.read(schema, map(self._period_of, days))

    def names_under(self, partition: PartitionValues) -> list[str]:
        """List the next partition column's values under `partition`, using only directory names."""
        names = files.list_dir(self.spark, self._folder(partition))
        return [name.partition("=")[2] for name in names if "=" in name]

    def written_at(self, days: Sequence[date]) -> DataFrame:
        """Return each day's earliest file modification time as `written_at`.

        Requires at least one day. Each day's partition must exist, but may have no rows.
        """
        reader = self.spark.read.format("binaryFile").option("basePath", self.path)
        files_df = reader.load([self._folder(self._period_of(day)) for day in days])
        day = col(self.by[-1]).cast("date").alias(self.by[-1])
        return files_df.groupBy(day).agg(F.min("modificationTime").alias("written_at"))

    def overwrite(
        self, df: DataFrame, target_partitions: Iterable[PartitionValues] = ()
    ) -> list[PartitionValues]:
        """Overwrite the partitions present in `df` and return their partition values.

        Existing `target_partitions` with no rows in `df` are truncated. All other partitions are
        left unchanged.
        """
        observed_df, get_partitions = self._watched(df)
        self._write(observed_df, "overwrite")
        written_partitions = get_partitions()
        for path in set(map(self._folder, target_partitions)) - set(
            map(self._folder, written_partitions)
        ):
            if files.exists(self.spark, path):
                create_empty_df(self.spark, df.drop(*self.by).schema).write.parquet(
                    path, "overwrite"
                )
        return written_partitions

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the partitions present in `df` and read them back."""
        return self.read(df.schema, self.overwrite(df))

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> DataFrame:
        """Like `replace`, but also truncate any of `days` that have no rows in `df`."""
        return self.read(df.schema, self.overwrite(df, map(self._period_of, days)))

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without checking for duplicates."""
        self._write(df, "append")

    def append_new(
        self, df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
    ) -> None:
        """Append rows whose key is not already in the table, creating the table if needed.

        `df` must have one row per key, and each key must belong to a single partition. Key
        comparison is null-safe. Only the partitions present in `df` are read, and existing files
        are never modified. Each write task sorts its rows by partition; set `num_tasks` to
        distribute the rows evenly across that many tasks.
        """
        if files.exists(self.spark, self.path):
            observed_df, get_partitions = self._watched(df)
            df = materialize(observed_df)
            existing_df = self.read(df.schema, get_partitions()).select(*keys)
            df = df.join(
                existing_df,
                [df[key].eqNullSafe(existing_df[key]) for key in keys],
                "left_anti",
            )
        self.append(df.repartition(num_tasks, *keys) if num_tasks else df)

    def _period_of(self, day: date) -> PartitionValues:
        return (f"{day:%Y%m}", day) if self.by[0] == "local_month" else (day,)

    def _periods_by_start(self) -> dict[date, PartitionValues]:
        pattern = re.compile(rf"{self.by[0]}=((\d{{4}})-?(\d\d)(?:-(\d\d))?)")
        matches = filter(
            None, map(pattern.fullmatch, files.list_dir(self.spark, self.path))
        )
        return {date(int(m[2]), int(m[3]), int(m[4] or 1)): (m[1],) for m in matches}

    def _folder(self, partition: PartitionValues) -> str:
        values = (_NULL_PARTITION if value is None else value for value in partition)
        return "/".join(
            [self.path, *(f"{n}={v}" for n, v in zip(self.by, values, strict=False))]
        )

    def _watched(
        self, df: DataFrame
    ) -> tuple[DataFrame, Callable[[], list[PartitionValues]]]:
        """Return `df` with an observation, and a callable that gets its partitions after an action."""
        if not self.by:
            return df, lambda: [()]
        observation = Observation()
        observed_df = df.observe(
            observation, collect_set(struct(*self.by)).alias("periods")
        )
        return observed_df, lambda: [
            tuple(partition) for partition in observation.get["periods"]
        ]

    def _write(self, df: DataFrame, mode: str) -> None:
        if self.spark.conf.get(REPARTITION_WRITES_SETTING, "false") == "true":
            df = df.hint("rebalance", *self.by)
        if self.by_place:
            df = df.withColumn("_place", z_order()).sortWithinPartitions(
                *self.by, "_place"
            )
            df = df.drop("_place")
        options = files.parquet_options(df.schema) | {
            "partitionOverwriteMode": "dynamic",
            # All jobs stage their files as attempt 0 by default, so an append would also commit
            # any files left behind by a killed job.
            "mapreduce.job.application.attempt.id": str(
                random.SystemRandom().randrange(1, 2**31)
            ),
        }
        df.write.options(**options).mode(mode).partitionBy(*self.by).parquet(self.path)


class Store:
    """An output directory. Without a `root`, uses a new path in the cluster's shared scratch space.

    An artifact that is fully rebuilt, such as a model or an export, is written to a new numbered
    version directory and published only once complete. Readers never see partial output, an
    interrupted job leaves the previous version current, and nothing is ever deleted.

    A store with a `root` is persistent (`lasting`), so parsed input is worth caching for later runs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.lasting = bool(root)
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "results")
        )

    def path(self, name: str) -> str:
        """Return the directory of a table or artifact."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, *partition_cols: str, by_place: bool = False
    ) -> PartitionedTable:
        """Return the named table, partitioned by `partition_cols`."""
        return PartitionedTable(self.spark, self.path(name), partition_cols, by_place)

    def publish(self, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        """Publish `df` as a new version of an artifact and read it back."""
        path = self.publish_with(
            name, lambda version_dir: write_table(df, version_dir, fmt)
        )
        return read_table(self.spark, path, df.schema, fmt)

    def publish_with(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a new artifact version with `write_fn`, publish it and return its directory."""
        versions = self._versions(name)
        version_dir = (
            f"{self.path(name)}/v{int(versions[-1][1:]) + 1 if versions else 1:06d}"
        )
        write_fn(version_dir)
        files.touch(self.spark, f"{version_dir}/{_PUBLISHED_MARKER}")
        return version_dir

    def current(self, name: str) -> str | None:
        """Return the directory of an artifact's latest published version, or None."""
        paths = (
            f"{self.path(name)}/{version}" for version in reversed(self._versions(name))
        )
        return next(
            (p for p in paths if files.exists(self.spark, f"{p}/{_PUBLISHED_MARKER}")),
            None,
        )

    def load(
        self, name: str, schema: StructType | str, fmt: str = "parquet"
    ) -> DataFrame:
        """Read the latest published version of a table."""
        version_dir = self.current(name)
        if version_dir is None:
            raise FileNotFoundError(f"nothing has been published in {self.path(name)}")
        return read_table(self.spark, version_dir, schema, fmt)

    def _versions(self, name: str) -> list[str]:
        return [
            v
            for v in files.list_dir(self.spark, self.path(name))
            if _VERSION_PATTERN.fullmatch(v)
        ]


def read_latest_partition(
    tables: Sequence[PartitionedTable], schema: StructType | str, as_of: date
) -> DataFrame:
    """Read the latest daily partition on or before `as_of` from the first table that has one."""
    for table in tables:
        days = [day for day in table.dates() if day <= as_of]
        if days:
            return table.read(schema, [(max(days),)])
    raise FileNotFoundError(
        f"no day up to {as_of} in {[table.path for table in tables]}"
    )
