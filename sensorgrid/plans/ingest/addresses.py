"""The address lookup table for all current and historical sensor positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sensorgrid.operators.keyed import first_per_key, join_lookup, find_new_keys
from sensorgrid.operators.nearest import Neighbors
from sensorgrid.plans.ingest.registry import get_latest_records, build_registry_records
from sensorgrid.scope import ALL_DATES, STUDY_REGION, Dates, Region
from sensorgrid.sources.store import Store
from sensorgrid.sources.tables import read_raw_stream, read_raw_table
from sensorgrid.streaming.batches import for_each_batch

POSITION = ("lat", "lon")
ADDRESS_COLUMNS = ("country", "state", "county", "city", "zipcode")

_DECIMALS = 6
_ADDRESS_TABLE = "address_book"
_ADDRESS_SCHEMA = """
    lat double, lon double, country string, state string, county string, city string,
    zipcode string, is_new boolean"""


def address_book(addresses: DataFrame) -> DataFrame:
    """Deduplicate addresses by position, keeping the lowest `address_id`."""
    return first_per_key(addresses, POSITION, "address_id").select(
        *POSITION, *ADDRESS_COLUMNS
    )


def with_address(rows: DataFrame, addresses: DataFrame) -> DataFrame:
    """Join address columns on exact position; unmatched rows get nulls."""
    return join_lookup(rows, address_book(addresses), POSITION).select(
        *rows.columns, *ADDRESS_COLUMNS
    )


def reverse_geocode(positions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the address of each position's nearest postal area, filling missing fields with ''."""
    address_cols = ["zipcode", *(name for name in ADDRESS_COLUMNS if name != "zipcode")]
    geocoded = Neighbors(gazetteer, address_cols).nearest(positions)
    return geocoded.select(*positions.columns, *ADDRESS_COLUMNS).fillna(
        "", list(ADDRESS_COLUMNS)
    )


def _round_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns({axis: F.round(axis, _DECIMALS) for axis in POSITION})


def with_stored_address(rows: DataFrame, store: Store) -> DataFrame:
    """Join the stored address lookup on rounded position; unmatched rows get nulls."""
    positions = _round_coordinates(rows.select(*POSITION)).distinct()
    lookup = join_lookup(
        store.table(_ADDRESS_TABLE).read(_ADDRESS_SCHEMA),
        positions,
        POSITION,
        "left_semi",
    )
    join_keys = {axis: f"_book_{axis}" for axis in POSITION}
    keyed = rows.withColumns(
        {key: F.round(axis, _DECIMALS) for axis, key in join_keys.items()}
    )
    joined = join_lookup(
        keyed, lookup.withColumnsRenamed(join_keys), list(join_keys.values())
    )
    return joined.select(*rows.columns, *ADDRESS_COLUMNS)


def update_address_lookup(
    data_dir: str, store: Store, registry: DataFrame
) -> DataFrame:
    """Append source addresses and newly geocoded registry positions to the lookup and return it.

    With a persistent store, each address file is read only once.
    """
    table = store.table(_ADDRESS_TABLE)

    def append_batch(addresses: DataFrame, _: int = 0) -> None:
        deduplicated = address_book(_round_coordinates(addresses))
        table.append_new(deduplicated.withColumn("is_new", lit(False)), POSITION)

    if store.lasting:
        for_each_batch(
            read_raw_stream(store.spark, data_dir, "addresses"),
            append_batch,
            table,
            None,
        )
    else:
        append_batch(read_raw_table(store.spark, data_dir, "addresses"))

    positions = _round_coordinates(registry.select(*POSITION).distinct())
    new_positions = find_new_keys(positions, table.read(_ADDRESS_SCHEMA), POSITION)
    geocoded = reverse_geocode(
        new_positions, read_raw_table(store.spark, data_dir, "zip_areas")
    )
    table.append_new(geocoded.withColumn("is_new", lit(True)), POSITION)
    return table.read(_ADDRESS_SCHEMA)


def refresh_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Incrementally update the address lookup, reverse geocoding only new registry positions."""
    records = build_registry_records(
        read_raw_table(spark, data_dir, "sensor_snapshots"), region, dates
    )
    return update_address_lookup(data_dir, Store(spark, out_dir), records)


def current_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state and address of every sensor, with no region filter."""
    sensor_cols = ("sensor_id", "parent_id", "sensor_name", "device_loc_typ", *POSITION)
    sensors = get_latest_records(
        read_raw_table(spark, data_dir, "sensor_snapshots")
    ).select(*sensor_cols)
    return with_address(sensors, read_raw_table(spark, data_dir, "addresses")).drop(
        "county"
    )
