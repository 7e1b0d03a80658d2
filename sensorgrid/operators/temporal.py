"""Date spines, time series upsampling and as-of joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    expr,
    floor,
    last_day,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from sensorgrid.functions.clock import (
    HOUR_S,
    MINUTE_S,
    SLOT_MINUTES,
    add_minutes,
    day_start,
    from_epoch,
    local_date,
    local_hour,
)
from sensorgrid.operators.keyed import join_lookup
from sensorgrid.scope import Dates


def get_date_range(df: DataFrame, ts: Column, zone: str) -> Dates | None:
    """Return the local date range of a timestamp column, or None if it has no valid values."""
    valid_ts = from_epoch(unix_seconds(ts))
    first, last = df.agg(
        *(local_date(agg_fn(valid_ts), zone) for agg_fn in (F.min, F.max))
    ).first()
    return Dates(first, last) if first else None


def day_spine(date_range: DataFrame) -> DataFrame:
    """Generate every `local_date` from the `first` to the `last` date of a one-row DataFrame."""
    return date_range.select(explode(sequence("first", "last")).alias("local_date"))


def month_spine(date_range: DataFrame) -> DataFrame:
    """Generate `month_start` and `month_end` for every month that overlaps the date range."""
    starts = sequence(trunc("first", "month"), col("last"), expr("INTERVAL 1 MONTH"))
    months = date_range.select(explode(starts).alias("month_start"))
    return months.withColumn("month_end", last_day("month_start"))


def hour_spine(date_range: DataFrame, zone: str) -> DataFrame:
    """Generate `hour_ts`, `local_date` and `local_hour` for the 23 to 25 hours of each day."""
    start = unix_seconds(day_start("local_date", zone))
    end = unix_seconds(day_start(date_add("local_date", 1), zone))
    seconds = explode(sequence(start, end - 1, lit(HOUR_S)))
    hour_ts = timestamp_seconds("second")
    hours = day_spine(date_range).select("local_date", seconds.alias("second"))
    return hours.select(
        hour_ts.alias("hour_ts"),
        "local_date",
        local_hour(hour_ts, zone).alias("local_hour"),
    )


def upsample_hours(
    hourly: DataFrame,
    series_key: Sequence[str],
    measures: Sequence[str],
    step_minutes: int = SLOT_MINUTES,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Upsample hourly rows to intervals of `step_minutes`, flagging the new rows as `added`.

    Each row except the last of a series is expanded within its own hour, so missing hours stay
    missing. Added and null measures are linearly interpolated in time between the nearest non-null
    values of the series. The last value is forward-filled; the first is not backfilled. Gaps longer
    than `max_gap`, between non-null values or since the last one, are left null.
    """
    series_window = Window.partitionBy(*series_key).orderBy("ts")
    lookback = series_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lookahead = Window.partitionBy(*series_key).orderBy(desc("ts"))
    lookahead = lookahead.rowsBetween(Window.unboundedPreceding, -1)

    helper_cols = {"_has_next": lead("ts").over(series_window).isNotNull()}
    for name in measures:
        point = struct(unix_seconds("ts").alias("at"), col(name).alias("value"))
        last_valid = F.last(when(col(name).isNotNull(), point), ignorenulls=True)
        helper_cols |= {
            f"_before_{name}": last_valid.over(lookback),
            f"_after_{name}": last_valid.over(lookahead),
        }

    def interpolate(name: str) -> Column:
        before = col(f"_before_{name}")
        after = col(f"_after_{name}")
        numerator = (after["value"] - before["value"]) * (
            unix_seconds("ts") - before["at"]
        )
        value = before["value"] + coalesce(
            numerator / (after["at"] - before["at"]), lit(0.0)
        )
        if max_gap is None:
            return value
        gap = coalesce(after["at"], unix_seconds("ts")) - before["at"]
        is_observed = unix_seconds("ts") == before["at"]
        return when(is_observed | (gap <= max_gap.total_seconds()), value)

    offsets = sequence(
        lit(0), when(col("_has_next"), 59).otherwise(0), lit(step_minutes)
    )
    return (
        hourly.withColumns(helper_cols)
        .withColumn("_offset", explode(offsets))
        .withColumn("ts", add_minutes("ts", col("_offset")))
        .withColumns({name: interpolate(name) for name in measures})
        .select(*hourly.columns, (col("_offset") > 0).alias("added"))
    )


def with_latest_report_time(
    df: DataFrame,
    ts_col: str,
    reports: DataFrame,
    step_minutes: int,
    zone: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Add `report_ts`, the latest report `ts` as of the start of the step containing `ts_col`.

    A report must be from the same local day and at most `tolerance` before the step; the column is
    null if none matches. Each distinct report time is exploded into the steps that it covers, so
    `df` needs only one equi-join and no sort.
    """
    step_s = step_minutes * MINUTE_S
    day = local_date("ts", zone)
    next_ts = lead("ts").over(Window.partitionBy(day).orderBy("ts"))
    valid_until = coalesce(next_ts, day_start(date_add(day, 1), zone))
    if tolerance is not None:
        expires_at = unix_seconds("ts") + int(tolerance.total_seconds()) + 1
        valid_until = least(valid_until, timestamp_seconds(expires_at))
    step_ranges = (
        reports.select("ts")
        .distinct()
        .select(
            col("ts").alias("report_ts"),
            ceil(unix_seconds("ts") / step_s).alias("first"),
            (ceil(unix_seconds(valid_until) / step_s) - 1).alias("last"),
        )
    )
    step_lookup = step_ranges.where(col("first") <= col("last")).select(
        "report_ts", explode(sequence("first", "last")).alias("_step")
    )
    with_step = df.withColumn("_step", floor(unix_seconds(ts_col) / step_s))
    return join_lookup(with_step, step_lookup, ["_step"]).drop("_step")


def latest_date_as_of(requested: DataFrame, available: DataFrame) -> DataFrame:
    """For each distinct `as_of`, return the `latest` `local_date` on or before it, or null."""
    days = (
        requested.select("as_of", lit(True).alias("asked"))
        .unionByName(
            available.select(col("local_date").alias("as_of"), "local_date"),
            allowMissingColumns=True,
        )
        .groupBy("as_of")
        .agg(F.max("asked").alias("asked"), F.max("local_date").alias("local_date"))
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    latest = F.max("local_date").over(Window.orderBy("as_of"))
    return days.withColumn("latest", latest).where("asked").select("as_of", "latest")
