"""Report each sensor's pollution levels by wind direction and time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from sensorgrid.plans.facts.archive import LABEL
from sensorgrid.plans.facts.live import get_or_build_monthly_facts
from sensorgrid.scope import ALL_DATES, STUDY_REGION, Dates, Region
from sensorgrid.sources.store import Store

FACTORS = ("wind_compass", "timeofday", "daytype")


def pollution_by_category(facts: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median and maximum per sensor, `factor` and `category`.

    `ratio` is the category mean divided by the sensor's overall mean, or null if that is not
    positive. A sensor has at most one fact per minute, so the date range bounds the number of
    values in each exact median.
    """
    unpivoted = facts.unpivot(["sensor_id", LABEL], list(FACTORS), "factor", "category")
    category_stats = unpivoted.groupBy("sensor_id", "factor", "category").agg(
        count("*").alias("n"),
        *(
            expr(f"{stat}({LABEL}) AS {stat}_{LABEL}")
            for stat in ("mean", "median", "max")
        ),
        F.sum(LABEL).alias("total"),
    )
    sensor_window = Window.partitionBy("sensor_id", "factor")
    overall_mean = F.sum("total").over(sensor_window) / F.sum("n").over(sensor_window)
    ratio = when(overall_mean > 0, col(f"mean_{LABEL}") / overall_mean)
    return category_stats.withColumn("ratio", ratio).drop("total")


def pollution_by_wind_and_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Summarise each sensor's particle counts by wind direction, time of day and day type.

    Reads every month that overlaps `dates` in full from the stored monthly facts, building only
    the missing dates.
    """
    facts = get_or_build_monthly_facts(
        data_dir, Store(spark, out_dir), region, dates.whole_months()
    )
    return pollution_by_category(facts)
