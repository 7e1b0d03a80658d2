"""Corpus token counts and truncation statistics for arbitrary context limits.

The corpus is tokenized once into an exact histogram of document lengths. The histogram has fewer
than sqrt(2 * total_tokens) + 1 rows, so subsequent queries are cheap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from sensorgrid.llm.steps import map_slices, text_or_empty
from sensorgrid.llm.tokenization import broadcast_encoder


def length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Return one row per distinct `length` in tokens, with `n_docs` and cumulative statistics.

    - `docs_at_least`, `tokens_at_least`: document and token counts for this length or longer;
    - `total_docs`, `total_tokens`: document and token counts for the whole corpus;
    - `quantile`: the fraction of documents of this length or shorter;
    - `truncated_tokens`: the tokens remaining if every document is truncated to this length.

    Texts are tokenized without truncation, and a special token's string counts as one token. Null
    and empty texts have length 0, and duplicate rows are counted separately. Other columns are
    ignored. Empty input produces no rows.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    lengths_df = map_slices(
        docs.select(text_or_empty(text_col).alias("text")),
        lambda texts: [encoder.value.lengths(texts)],
        "length bigint",
    )
    cumulative_window = Window.orderBy(desc("length")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_docs = col("n_docs")
    n_tokens = col("n_docs") * col("length")
    histogram = (
        lengths_df.groupBy("length")
        .agg(count("*").alias("n_docs"))
        .withColumns(
            {
                "docs_at_least": F.sum(n_docs).over(cumulative_window),
                "tokens_at_least": F.sum(n_tokens).over(cumulative_window),
                "total_docs": F.sum(n_docs).over(global_window),
                "total_tokens": F.sum(n_tokens).over(global_window),
            }
        )
    )
    tokens_lost = col("tokens_at_least") - col("length") * col("docs_at_least")
    docs_at_most = col("total_docs") - col("docs_at_least") + n_docs
    return histogram.withColumns(
        {
            "quantile": docs_at_most / col("total_docs"),
            "truncated_tokens": col("total_tokens") - tokens_lost,
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest `length` whose quantile reaches each `share`, or null if none does."""
    quantile_structs = [
        struct(
            lit(float(probability)).alias("share"),
            F.min(when(col("quantile") >= probability, col("length"))).alias("length"),
        )
        for probability in probabilities
    ]
    return histogram.agg(array(*quantile_structs).alias("rows")).select(inline("rows"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut`, `tokens_kept` and `tokens_lost` for truncation at each `context_limit`."""
    limit_structs = []
    for limit in limits:
        over_limit_docs, over_limit_tokens = (
            coalesce(F.max(when(col("length") > limit, col(cumulative_col))), lit(0))
            for cumulative_col in ("docs_at_least", "tokens_at_least")
        )
        tokens_lost = over_limit_tokens - over_limit_docs * limit
        limit_structs.append(
            struct(
                lit(limit).cast("bigint").alias("context_limit"),
                over_limit_docs.alias("docs_cut"),
                (coalesce(F.max("total_tokens"), lit(0)) - tokens_lost).alias(
                    "tokens_kept"
                ),
                tokens_lost.alias("tokens_lost"),
            )
        )
    return histogram.agg(array(*limit_structs).alias("rows")).select(inline("rows"))
