"""Reports on sensor snapshots: changes between polls, sensor locations and column profiles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from sensorgrid.functions.clock import from_epoch
from sensorgrid.functions.geo import is_valid_position
from sensorgrid.functions.numbers import parse_digits, parse_number
from sensorgrid.operators.keyed import first_per_key, last_per_key
from sensorgrid.operators.profiling import (
    compute_correlations,
    describe_categorical_columns,
    describe_numeric_columns,
    histogram,
)
from sensorgrid.operators.ranking import top_n_per_group
from sensorgrid.operators.shaping import evaluate_once
from sensorgrid.plans.ingest.addresses import current_sensors
from sensorgrid.plans.ingest.registry import get_latest_records
from sensorgrid.sources.snapshots import (
    TEXT_MEASURES,
    flatten_snapshots,
    parse_poll_time,
)
from sensorgrid.sources.tables import read_raw_table

NO_METRO = "No MSA region"

# List kind -> (column to rank, columns to partition the ranking by).
PLACE_GROUPINGS = {
    "country": ("country", ()),
    "state": ("state", ("country",)),
    "city": ("city", ("country",)),
    "state_city": ("city", ("country", "state")),
}

CATEGORICAL_FIELDS = (
    *(
        "a_h",
        "device_loc_typ",
        "high_reading_flag",
        "hidden",
        "sensor_id",
        "sensor_name",
    ),
    *("parent_id", "primary_id", "secondary_id", "sensor_type", "is_owner"),
)


def diff_consecutive_polls(snapshots: DataFrame) -> DataFrame:
    """Count sensors added, removed and updated since the previous poll, omitting the first poll.

    Avoids a self-join by tagging each record with the poll its sensor last appeared in. A sensor
    is common to both polls when that tag matches the immediately preceding poll.
    """
    records = snapshots.select(
        "record_id",
        "sensor_id",
        parse_poll_time().alias("poll_ts"),
        from_epoch("last_seen").alias("seen"),
    )
    deduplicated = last_per_key(
        records.dropna(subset="poll_ts"), ["sensor_id", "poll_ts"], "record_id"
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("poll_ts")
    sensor_changes = deduplicated.select(
        "poll_ts",
        lag("poll_ts").over(sensor_window).alias("listed_at"),
        (~col("seen").eqNullSafe(lag("seen").over(sensor_window))).alias("updated"),
    )
    polls = (
        sensor_changes.groupBy("poll_ts", "listed_at")
        .agg(count("*").alias("n"), count_if("updated").alias("n_updated"))
        .groupBy("poll_ts")
        .agg(
            F.sum("n").alias("n"),
            F.max(struct("listed_at", "n", "n_updated")).alias("kept"),
        )
    )

    # An unpartitioned window is safe here: there is one row per poll, at most 1440 per day.
    poll_window = Window.orderBy("poll_ts")
    with_previous = polls.withColumns(
        {
            "previous_ts": lag("poll_ts").over(poll_window),
            "previous_n": lag("n").over(poll_window),
        }
    )
    has_common_sensors = col("kept.listed_at") == col("previous_ts")
    n_common = when(has_common_sensors, col("kept.n")).otherwise(0)
    return with_previous.dropna(subset="previous_ts").select(
        "poll_ts",
        "previous_ts",
        col("n").alias("n_sensors"),
        (col("n") - n_common).alias("n_added"),
        (col("previous_n") - n_common).alias("n_removed"),
        (col("n") - col("previous_n")).alias("net_added"),
        when(has_common_sensors, col("kept.n_updated")).otherwise(0).alias("n_updated"),
    )


def count_sensors_by_metro(sensors: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Rank metro areas by sensor count, pre-aggregating by zip code before the lookup join."""
    metro_code = coalesce(parse_digits("msa"), parse_digits("pmsa"), lit(0))
    areas = zip_areas.withColumns(
        {"zip": parse_digits("zipcode"), "metro_code": metro_code}
    )
    name_expr = when(col("metro_code") == 0, NO_METRO).otherwise(F.min("metro_name"))
    metro_names = areas.groupBy("metro_code").agg(name_expr.alias("metro_name"))
    counts = (
        sensors.groupBy(parse_digits("zipcode").alias("zip"))
        .count()
        .join(first_per_key(areas, ["zip"], "zipcode"), "zip")
        .groupBy("metro_code")
        .agg(F.sum("count").alias("n_sensors"))
    )
    rank = row_number().over(Window.orderBy(desc("n_sensors"), "metro_code"))
    return metro_names.join(counts, "metro_code").withColumn("metro_rank", rank)


def top_places_by_sensor_count(sensors: DataFrame, n: int) -> DataFrame:
    """Return the top `n` places for each of `PLACE_GROUPINGS`, rolled up from per-city counts."""

    def build_grouping_struct(
        kind: str, place_column: str, partition_columns: tuple[str, ...]
    ) -> Column:
        partition_fields = [
            (col(level) if level in partition_columns else lit("")).alias(f"in_{level}")
            for level in ("country", "state")
        ]
        return struct(
            lit(kind).alias("list_kind"),
            *partition_fields,
            col(place_column).alias("place"),
        )

    location_columns = [
        nullif(level, lit("")).alias(level) for level in ("country", "state", "city")
    ]
    groupings = array(
        [build_grouping_struct(kind, *spec) for kind, spec in PLACE_GROUPINGS.items()]
    )
    group_keys = ["list_kind", "in_country", "in_state"]
    counts = (
        sensors.groupBy(location_columns)
        .count()
        .select(inline(groupings), "count")
        .dropna()
        .groupBy(*group_keys, "place")
        .agg(F.sum("count").alias("n_sensors"))
    )
    ranked = top_n_per_group(
        counts, group_keys, [desc("n_sensors"), "place"], n, "place_rank"
    )
    return ranked.select(*group_keys, "place_rank", "place", "n_sensors")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of sensors added, removed and updated between consecutive polls."""
    return diff_consecutive_polls(read_raw_table(spark, data_dir, "sensor_snapshots"))


def sensors_per_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensors per metropolitan area, to help choose a study region."""
    return count_sensors_by_metro(
        current_sensors(spark, data_dir), read_raw_table(spark, data_dir, "zip_areas")
    )


def top_places(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Return the countries, states and cities with the most sensors."""
    return top_places_by_sensor_count(current_sensors(spark, data_dir), n)


def sensors_by_location_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current sensors and distinct positions by location type (outside, inside or unknown)."""
    sensors = get_latest_records(read_raw_table(spark, data_dir, "sensor_snapshots"))
    return (
        sensors.groupBy("device_loc_typ", "lat", "lon")
        .agg(count("*").alias("n"), count("parent_id").alias("n_second"))
        .groupBy("device_loc_typ")
        .agg(
            F.sum("n").alias("n_sensors"),
            F.sum("n_second").alias("n_second_units"),
            count_if(is_valid_position()).alias("n_positions"),
        )
    )


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the snapshots' text and ID columns: count, distinct count and most frequent value."""
    return describe_categorical_columns(
        read_raw_table(spark, data_dir, "sensor_snapshots"), CATEGORICAL_FIELDS
    )


def _read_polled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_measures = read_raw_table(spark, data_dir, "sensor_snapshots").select(
        *TEXT_MEASURES
    )
    return evaluate_once(
        raw_measures, **{name: parse_number(name) for name in TEXT_MEASURES}
    )


def profile_polled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the snapshot measures that arrive as strings, including non-numeric value counts."""
    return describe_numeric_columns(
        _read_polled_measures(spark, data_dir), TEXT_MEASURES
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate particulate level, temperature, humidity and pressure over all polled records."""
    return compute_correlations(_read_polled_measures(spark, data_dir), TEXT_MEASURES)


def update_interval_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of sensor update intervals, in 30-second bins up to 210 seconds."""
    records = flatten_snapshots(read_raw_table(spark, data_dir, "sensor_snapshots"))
    bins = histogram(records, col("since_modified_ms") / 1000, range(0, 211, 30))
    return bins.select(
        bins.lower_edge.alias("lower_s"), bins.upper_edge.alias("upper_s"), "n"
    )
