"""Track the deliveries received for each date and which of them have been processed.

Each of the four incremental sources is parsed once, when its files are first seen, into a log by
date. A receipt summarizes the deliveries in one batch of files for one date. The ledger stores the
receipts each date was last built from, so a receipt missing from it marks that date for a rebuild.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from sensorgrid.operators.shaping import conform_to_schema, union_all
from sensorgrid.plans.ingest.feeds import landed_entries
from sensorgrid.plans.ingest.monitors import ingest_pm25_deliveries, update_site_table
from sensorgrid.plans.ingest.registry import ingest_polls
from sensorgrid.plans.ingest.weather import ingest_wind_reports
from sensorgrid.runtime import run_in_parallel
from sensorgrid.scope import Region
from sensorgrid.sources.store import Store

PAYLOADS = "payloads"
POLLS = "polls"
WIND_LINES = "wind_lines"
MONITOR_RECORDS = "monitor_records"

# The column that uniquely identifies a delivery in each source.
_ID_COLUMNS = {
    PAYLOADS: "arrival.fetch_id",
    POLLS: "record_id",
    WIND_LINES: "line_id",
    MONITOR_RECORDS: "record_id",
}
_RECEIPT_KEY = ("local_date", "source", "batch_id", "fetched_on")
_COUNT_KEY_SCHEMA = (
    "local_date date, source string, batch_id int, fetched_on date, site string"
)


def receipt_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up receipts: delivery count and ID range."""
    agg_fns = {"n_deliveries": F.sum, "first_id": F.min, "last_id": F.max}
    return [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]


class DeliveryLog:
    """Log of all deliveries that have landed in a data directory.

    If `cutoff_date` is set, payloads fetched after that local date are excluded. Creating an
    instance ingests any new files; previously ingested files are not read again.
    """

    def __init__(
        self,
        data_dir: str,
        store: Store,
        region: Region,
        cutoff_date: date | None = None,
    ) -> None:
        logs = run_in_parallel(
            store.spark,
            lambda: landed_entries(data_dir, store, region.zone),
            lambda: ingest_polls(data_dir, store, region),
            lambda: ingest_wind_reports(data_dir, store, region.zone),
            lambda: ingest_pm25_deliveries(data_dir, store, region.zone),
        )
        self.logs = dict(zip(_ID_COLUMNS, logs, strict=True))
        self._is_due = ~(col("fetched_on") > lit(cutoff_date).cast("date")).eqNullSafe(
            True
        )
        self._ledger = store.table("ledger", "local_date")
        self._tallies, self.sites = run_in_parallel(
            store.spark,
            lambda: self._tallied(store),
            lambda: update_site_table(store, self.logs[MONITOR_RECORDS]),
        )

    def of(self, source: str, days: Iterable[date]) -> DataFrame:
        """Return the parsed rows of `source` for the given dates."""
        df = self.logs[source].of_days(days)
        return df.where(self._is_due) if source == PAYLOADS else df

    def receipts(self) -> DataFrame:
        """Compute `receipt_aggregates` per date, source, batch and fetch date.

        A monitor record can change its site's coordinates for all dates, so each receipt also
        includes a hash of its `sites`.
        """
        due_df = self._tallies.where(self._is_due).join(self.sites, "site", "left")
        sites_hash = bit_xor(xxhash64("site", "lat", "lon")).alias("sites")
        return due_df.groupBy(*_RECEIPT_KEY).agg(*receipt_aggregates(), sites_hash)

    def pending(self) -> DataFrame:
        """Return the `receipts` that are not yet in the ledger."""
        receipts_df = self.receipts()
        return receipts_df.subtract(self._ledger.read(receipts_df.schema))

    def touched_dates(self) -> dict[str, list[date]]:
        """Return the dates with `pending` receipts, keyed by source."""
        pending_rows = sorted(
            self.pending().select("local_date", "source").distinct().collect()
        )
        return {
            name: [day for day, source in pending_rows if source == name]
            for name in self.logs
        }

    def record_built(self, days: Iterable[date]) -> None:
        """Mark the given dates as processed by writing their current receipts to the ledger."""
        self._ledger.overwrite(
            self.receipts().where(col("local_date").isin(list(days)))
        )

    def _tallied(self, store: Store) -> DataFrame:
        """Persist delivery counts for new batches and return the counts for all batches."""
        table = store.table("delivered", "source", "batch_id")
        new_dfs = []
        for source, log in self.logs.items():
            df = log.except_batches(table.names_under((source,)))
            df = df.withColumns(
                {"source": lit(source), "first_id": col(_ID_COLUMNS[source])}
            )
            new_dfs.append(
                conform_to_schema(df, f"{_COUNT_KEY_SCHEMA}, first_id bigint")
            )
        per_delivery_cols = {"n_deliveries": lit(1), "last_id": col("first_id")}
        deliveries_df = union_all(*new_dfs).distinct().withColumns(per_delivery_cols)
        counts_df = deliveries_df.groupBy(*_RECEIPT_KEY, "site").agg(
            *receipt_aggregates()
        )
        table.overwrite(counts_df)
        return table.read(counts_df.schema)
