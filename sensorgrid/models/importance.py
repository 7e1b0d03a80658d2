"""Feature importance for fitted models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from sensorgrid.models.regressors import Model
from sensorgrid.models.trees import Forest
from sensorgrid.models.trees.samples import SEED, feature_array
from sensorgrid.operators.ranking import average_rank, running_total
from sensorgrid.runtime import materialize, get_shuffle_partitions, create_local_df


def split_importance(spark: SparkSession, model: Forest) -> DataFrame:
    """Return each feature's share of the forest's variance reduction, and its rank."""
    importances = model.importances()
    rows = [
        (name, index, importances[index]) for index, name in enumerate(model.features)
    ]
    importance_df = create_local_df(
        spark, rows, "feature string, feature_no int, importance double"
    )
    return importance_df.withColumn("importance_rank", average_rank("importance"))


def _permute_rows(df: DataFrame, repeats: int, seed: int) -> DataFrame:
    """Return each row once per `repeat`, with randomly permuted feature values in `donor`.

    Rows are numbered in `repeats + 1` random orders, and the first order is joined to each of the
    others on row number.
    """
    replicated = df.withColumn("repeat", explode(sequence(lit(0), lit(repeats))))
    sort_keys = [xxhash64("key", "repeat", lit(seed)), "key"]
    numbered = running_total(replicated, sort_keys, by=["repeat"])
    donors = numbered.where(col("repeat") > 0)
    donors = donors.select("running", "repeat", col("values").alias("donor"))
    return (
        numbered.where(col("repeat") == 0)
        .drop("repeat")
        .join(donors.hint("merge"), "running")
    )


def permutation_importance(
    model: Model,
    df: DataFrame,
    key: str,
    label: str,
    repeats: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return the mean and standard deviation of the drop in R2 when each feature is permuted.

    All features and repeats are scored in one job. Rows whose value is unchanged by the permutation
    keep the same error and are skipped, which avoids most of the work for sparse neighbour features.
    """
    spark = df.sparkSession
    squared_error = F.pow(col("actual") - col("predicted"), 2)
    labeled = df.select(key, label, feature_array(model.features)).toDF(
        "key", "actual", "values"
    )
    scored = materialize(
        model.predict(labeled, col("values")).withColumn("miss", squared_error)
    )
    sum_squares = var_pop("actual") * count("*")
    n_rows, total_sum_squares, base_r2 = scored.agg(
        count("*"), sum_squares, 1 - try_divide(F.sum("miss"), sum_squares)
    ).first()

    feature_no = col("feature_no")
    values = col("values")
    changed_rows = (
        _permute_rows(scored.drop("predicted"), repeats, seed)
        .repartition(get_shuffle_partitions(spark), "key")
        .select("*", posexplode("donor").alias("feature_no", "drawn"))
        .where(col("drawn") != values[feature_no])
    )
    permuted_values = concat(
        F.slice(values, 1, feature_no),
        array("drawn"),
        F.slice(values, feature_no + 2, size(values)),
    )
    by_trial = model.predict(changed_rows, permuted_values).groupBy(
        "feature_no", "repeat"
    )
    r2_drops = by_trial.agg(
        try_divide(F.sum(squared_error - col("miss")), lit(total_sum_squares)).alias(
            "drop"
        )
    )

    features = enumerate(model.features)
    trials = [
        (name, index, repeat + 1)
        for index, name in features
        for repeat in range(repeats)
    ]
    return (
        create_local_df(spark, trials, "feature string, feature_no int, repeat int")
        .join(r2_drops, ["feature_no", "repeat"], "left")
        .fillna(0.0, ["drop"])
        .groupBy("feature")
        .agg(
            lit(n_rows).cast("bigint").alias("n_rows"),
            lit(base_r2).cast("double").alias("base_r2"),
            avg("drop").alias("mean_drop"),
            stddev_pop("drop").alias("std_drop"),
        )
    )


def group_importance(
    impurity_df: DataFrame, permutation_df: DataFrame, groups: Mapping[str, str]
) -> DataFrame:
    """Sum and rank impurity and permutation importance, grouping by the prefixes in `groups`."""
    feature = col("feature")
    group_cases = [
        when(feature.startswith(prefix), name) for prefix, name in groups.items()
    ]
    group_totals = (
        impurity_df.join(permutation_df, "feature")
        .groupBy(coalesce(*group_cases, feature).alias("feature_group"))
        .agg(
            count("*").cast("int").alias("n_features"),
            F.sum("importance").alias("impurity"),
            F.sum("mean_drop").alias("permutation"),
        )
    )
    total = F.sum("permutation").over(Window.partitionBy())
    rank_window = Window.orderBy("permutation_rank", "impurity_rank", "feature_group")
    return group_totals.withColumns(
        {
            "permutation_share": try_divide("permutation", total),
            "impurity_rank": average_rank("impurity"),
            "permutation_rank": average_rank("permutation"),
        }
    ).withColumn("list_position", row_number().over(rank_window))
