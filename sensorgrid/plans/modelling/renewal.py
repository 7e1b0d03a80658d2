"""Retrain the production model on the network's fused facts instead of the archive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, last_day, trunc, unix_seconds

from sensorgrid.functions.wind import wind_vector
from sensorgrid.models.trees.growth import FOREST_BINS, FOREST_DEPTH
from sensorgrid.operators.grid import with_cell
from sensorgrid.operators.neighborhood import CELL_KEY
from sensorgrid.operators.rasters import Rasters
from sensorgrid.operators.shaping import within_bounds
from sensorgrid.operators.temporal import month_spine
from sensorgrid.plans.facts.archive import LABEL
from sensorgrid.plans.facts.live import (
    FACT_KEY,
    daily_table,
    get_monthly_table,
    get_or_build_monthly_facts,
)
from sensorgrid.plans.features.training import (
    CONDITION_FEATURES,
    FEATURES,
    PLAUSIBLE_BOUNDS,
    publish_split,
    split_and_impute,
    with_features,
)
from sensorgrid.plans.geography.terrain import read_terrain
from sensorgrid.plans.modelling.trees import fit_forest, publish_model, score_and_report
from sensorgrid.runtime import (
    run_in_parallel,
    create_empty_df,
    log_metrics,
    create_local_df,
)
from sensorgrid.scope import ALL_DATES, STUDY_REGION, Dates, Region
from sensorgrid.sources.store import Store

_PARTITION_COLUMNS = ("local_month", "local_date")


def filter_plausible_facts(facts: DataFrame, region: Region) -> DataFrame:
    """Keep curated facts within plausible bounds and add their month, grid cell and wind vector."""
    month_columns = {
        "month_start": trunc("local_date", "month"),
        "month_end": last_day("local_date"),
    }
    plausible = with_cell(facts.where(within_bounds(PLAUSIBLE_BOUNDS)), region.grid)
    return plausible.withColumns(month_columns | wind_vector()).select(
        *FACT_KEY,
        *_PARTITION_COLUMNS,
        *month_columns,
        "lat",
        "lon",
        *CELL_KEY,
        LABEL,
        *CONDITION_FEATURES,
    )


def _find_missing_months(store: Store, months: Dates) -> list[str]:
    stored_months = [
        start for start in get_monthly_table(store).dates() if start in months
    ]
    bounds = (
        months.first or min(stored_months, default=None),
        months.last or max(stored_months, default=None),
    )
    spine = month_spine(
        create_local_df(store.spark, [bounds], "first date, last date")
    ).collect()
    return [f"{start} to {end}" for start, end in spine if start not in stored_months]


def overwrite_extract(
    store: Store, facts: DataFrame, days: Sequence[date], region: Region
) -> DataFrame:
    """Overwrite the extract's partitions for `days` with the plausible curated facts."""
    return store.table("facts_extract", *_PARTITION_COLUMNS).replace_days(
        filter_plausible_facts(facts, region), days
    )


def replace_training_rows(
    store: Store, extract: DataFrame, days: Sequence[date], terrain: Rasters
) -> DataFrame:
    """Add features to a stored extract and overwrite the training table's partitions for `days`."""
    rows = with_features(extract, terrain).select(
        *FACT_KEY,
        "month_start",
        "month_end",
        *CELL_KEY,
        LABEL,
        *FEATURES,
        *_PARTITION_COLUMNS,
    )
    return store.table("facts_training_table", *_PARTITION_COLUMNS).replace_days(
        rows, days
    )


def _extend_training_table(
    data_dir: str, store: Store, region: Region, dates: Dates
) -> DataFrame:
    months = dates.whole_months()
    facts, terrain = run_in_parallel(
        store.spark,
        lambda: get_or_build_monthly_facts(data_dir, store, region, months),
        lambda: read_terrain(store.spark, data_dir),
    )
    days = [day for day in daily_table(store).dates() if day in months]
    extract = overwrite_extract(store, facts, days, region)
    log_metrics(
        "facts extract",
        rows=extract.count(),
        skipped=_find_missing_months(store, months),
    )
    return replace_training_rows(store, extract, days, terrain).drop(
        *_PARTITION_COLUMNS
    )


def facts_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Build extracts and a training table of labels and 32 features from the stored monthly facts.

    Processes every month that overlaps `dates` in full, overwriting existing months and skipping
    those without facts.
    """
    return _extend_training_table(data_dir, Store(spark, out_dir), region, dates)


def retrain_from_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dates: Dates = ALL_DATES,
    depth: int = FOREST_DEPTH,
    bins: int = FOREST_BINS,
    region: Region = STUDY_REGION,
) -> DataFrame:
    """Retrain the production model on the stored monthly facts and score their test split.

    If there are no training rows, the current model is kept and the result is empty.
    """
    store = Store(spark, out_dir)
    rows = _extend_training_table(data_dir, store, region, dates)
    split_key = concat_ws(":", "sensor_id", unix_seconds("ts"))
    split_rows = split_and_impute(rows, split_key, FACT_KEY, are_stored=True)
    train, test = publish_split(store, split_rows, "facts_")
    if train.isEmpty():
        return create_empty_df(
            spark, "sensor_id bigint, ts timestamp, actual double, predicted double"
        )
    model = publish_model(store, fit_forest(train, FACT_KEY, depth, bins))
    return score_and_report("forest", model, test, FACT_KEY)
