"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the session, the previous stage's output, and the standard tables' directory.
All but the last preserve their input columns, updating `n_chars` when they edit a text.
Rows with nulls are filtered like any other row, and null text stays null. Duplicate rows that
contain words are reduced to one, and empty input gives empty output. No stage truncates long
texts, and filters pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from sensorgrid.llm.decontamination import decontaminate
from sensorgrid.llm.jaccard import JaccardConfig, drop_near_duplicates
from sensorgrid.llm.packing import pack_documents
from sensorgrid.llm.queries import read_corpus_table
from sensorgrid.llm.secrets import (
    RandomnessModel,
    build_labelled_samples,
    redact_secrets,
)
from sensorgrid.llm.steps import materialize_and_clean_up
from sensorgrid.llm.toxicity import drop_toxic, learn_lexicon


def _adjust_n_chars(docs: DataFrame, sign: int) -> DataFrame:
    """Subtract the text length from `n_chars` before an edit (-1), or add it back after (+1)."""
    if "n_chars" not in docs.columns:
        return docs
    length = coalesce(F.length("text"), lit(0))
    return docs.withColumn("n_chars", col("n_chars") + sign * length)


def run_toxicity_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled documents."""
    labelled_docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs, learn_lexicon(labelled_docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def run_deduplication_stage(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard, five-word shingles)."""
    return drop_near_duplicates(docs, JaccardConfig(n=5, percent=80))


def run_decontamination_stage(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, and drop documents that consist mostly of them."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _adjust_n_chars(decontaminate(_adjust_n_chars(docs, -1), benchmark), 1)


def run_redaction_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder."""
    model = RandomnessModel.fit(build_labelled_samples(docs))
    return _adjust_n_chars(redact_secrets(_adjust_n_chars(docs, -1), model), 1)


def run_packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a 1024-token sequence."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("toxicity", run_toxicity_stage),
    ("near_duplicates", run_deduplication_stage),
    ("decontamination", run_decontamination_stage),
    ("secrets", run_redaction_stage),
    ("packing", run_packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory.

    A stage's input and intermediate data are deleted once its result is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream, (_, last_stage) = stages
        return materialize_and_clean_up(
            lambda: last_stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
