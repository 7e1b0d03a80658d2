"""Per-file min/max timestamps for raw tables, used to skip files outside a run's date range."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, replace, url_decode

from sensorgrid.operators.temporal import get_date_range
from sensorgrid.runtime import create_empty_df
from sensorgrid.scope import Dates
from sensorgrid.sources.schemas import RAW_SCHEMAS
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_stream
from sensorgrid.streaming.batches import for_each_batch


@dataclass(frozen=True)
class FileSpans:
    """An index of the `first` and `last` timestamp in each `file` of a raw table."""

    spans: DataFrame
    name: str
    zone: str

    @classmethod
    def of(
        cls, data_dir: str, store: Store, name: str, ts: Column, zone: str
    ) -> "FileSpans":
        """Index new files by event time `ts` and return the store's updated index."""
        table = store.table(f"{name}_spans", "batch_id")

        def write_spans(batch: DataFrame, batch_id: int) -> None:
            spans = batch.groupBy("file").agg(F.min("at"), F.max("at"), lit(batch_id))
            table.overwrite(spans.toDF("file", "first", "last", "batch_id"))

        # The metadata path is a URL. Escape "+" so that it is not decoded as a space.
        path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        stream = read_raw_stream(store.spark, data_dir, name).select(
            path.alias("file"), ts.alias("at")
        )
        for_each_batch(stream, write_spans, table, None)
        return cls(
            table.read("file string, first timestamp, last timestamp"), name, zone
        )

    def dates(self, bounds: Dates) -> Dates | None:
        """Return the date range of files overlapping `bounds`, clipped to it, or None if none do."""
        endpoints = self._reaching(bounds).select(
            explode(array("first", "last")).alias("end")
        )
        span = get_date_range(endpoints, col("end"), self.zone)
        return span and Dates(
            max(span.first, bounds.first or span.first),
            min(span.last, bounds.last or span.last),
        )

    def read(self, dates: Dates) -> DataFrame:
        """Read the files that overlap `dates`, without filtering their rows."""
        spark = self.spans.sparkSession
        schema = RAW_SCHEMAS[self.name]
        paths = [path for (path,) in self._reaching(dates).select("file").collect()]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def _reaching(self, dates: Dates) -> DataFrame:
        candidates = self.spans.where(
            Dates(first=dates.first).hold_instant("last", self.zone)
        )
        return candidates.where(Dates(last=dates.last).hold_instant("first", self.zone))
