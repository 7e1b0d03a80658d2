"""Dataset splitting, sampling and outlier trimming for clean readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorgrid.operators.ranking import trim_above_quantile
from sensorgrid.operators.sampling import (
    TRAIN,
    sample_exact_n,
    split_by_group,
    split_label,
)
from sensorgrid.plans.facts.archive import LABEL, clean_readings
from sensorgrid.runtime import materialize
from sensorgrid.scope import STUDY_REGION, Region

OUTLIER_QUANTILE = 0.999
SAMPLE_SEED = 55


def with_dataset_split(entries: DataFrame) -> DataFrame:
    """Add a `dataset` column assigning each entry to 'train', 'dev' or 'test' (70/10/20)."""
    return entries.withColumn("dataset", split_label("entry_id"))


def filter_by_dataset(df: DataFrame, *names: str) -> DataFrame:
    """Return the rows in the named dataset splits."""
    return df.where(col("dataset").isin(*names))


def split_readings(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Split the readings 70/10/20, keeping assignments stable as the archive grows."""
    readings = clean_readings(spark, data_dir, region=region)
    return with_dataset_split(readings.select("entry_id", "sensor_id"))


def split_by_sensor(
    spark: SparkSession, data_dir: str, *, region: Region = STUDY_REGION
) -> DataFrame:
    """Split 70/10/20 by sensor so that models are evaluated on unseen locations."""
    readings = clean_readings(spark, data_dir, region=region)
    return split_by_group(readings.select("entry_id", "sensor_id"), "sensor_id")


def sample_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 100_000,
    seed: int = SAMPLE_SEED,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Return a reproducible uniform sample of exactly `n` readings."""
    readings = clean_readings(spark, data_dir, region=region)
    entries = readings.select("entry_id", "sensor_id", "ts", LABEL)
    return sample_exact_n(entries, "entry_id", n, seed)


def trim_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    quantile: float = OUTLIER_QUANTILE,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Return the readings below an exact quantile computed on the training split only."""
    readings = clean_readings(spark, data_dir, region=region)
    split_df = materialize(
        with_dataset_split(readings).select("entry_id", "dataset", LABEL)
    )
    return trim_above_quantile(
        split_df, LABEL, quantile, fit_on=filter_by_dataset(split_df, TRAIN)
    )
