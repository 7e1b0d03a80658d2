"""Corpus operators applied with default settings to the standard tables in a data directory.

The tables are `documents` (doc_id, text, ...), `benchmark` (item_id, text), `labels` (doc_id,
toxic), `embeddings` (vec_id, embedding) and `pages` (page_id, url), each stored as `NAME.parquet`.
Texts and arrays are returned as digests so that two runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from sensorgrid.llm.alignment import TokenAligner
from sensorgrid.llm.decontamination import MatchThresholds, find_contamination
from sensorgrid.llm.jaccard import JaccardConfig, similarity_components
from sensorgrid.llm.language_model import LanguageModel
from sensorgrid.llm.packing import pack_documents
from sensorgrid.llm.periodic_runs import RunThresholds, find_runs
from sensorgrid.llm.repeats import remove_repeats
from sensorgrid.llm.secrets import (
    KNOWN_PATTERNS,
    RANDOM_KIND,
    RandomnessModel,
    build_labelled_samples,
    scan_secrets,
)
from sensorgrid.llm.simhash import as_hex, cluster_by_simhash
from sensorgrid.llm.token_counts import length_histogram
from sensorgrid.llm.top_k import quantise_embeddings, top_k_inner_products
from sensorgrid.llm.toxicity import TOXICITY_THRESHOLD, learn_lexicon, score_toxicity
from sensorgrid.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from sensorgrid.runtime import create_local_df

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`; null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _array_digest(items: Column) -> Column:
    return sha2(array_join(items, ","), 256)


def _words_digest(text_col: str) -> Column:
    return sha2(
        trim(regexp_replace(text_col, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")), 256
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram or an entire shorter item."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        read_corpus_table(spark, data_dir, "benchmark"),
        MatchThresholds(words=10, coverage=1.0),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        _array_digest(col("items")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of document token counts, with totals, quantiles and truncated totals."""
    return length_histogram(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token training sequences and return each piece's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, capacity=1024, end_id=2, keep_ids=False)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 85% Jaccard similarity on 4-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return similarity_components(docs, JaccardConfig(n=4, percent=85))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each `vec_id` divisible by 20."""
    vectors = quantise_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return top_k_inner_products(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's known-pattern secrets, plus all its spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = scan_secrets(
        docs, RandomnessModel.fit(build_labelled_samples(docs)), whole_matches=True
    )

    def count_kind(kind: str) -> Column:
        kind_spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return size(kind_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    known_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scanned.select(
        "doc_id",
        *(count_kind(pattern.kind) for pattern in KNOWN_PATTERNS),
        _array_digest(format_spans(known_spans)).alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability, holding out one of seven folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = LanguageModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 or more words and summarise each document's remaining text."""
    cleaned = remove_repeats(read_corpus_table(spark, data_dir, "documents"), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _words_digest("text").alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five label folds from lexicon training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    lexicon = learn_lexicon(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs.select("doc_id", "text"), lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page; pages that match no rule are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(pages, rules).drop("url")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Summarise each document's periodic runs, its longest run and its collapsed text.

    Runs need at least six words and four periods. Ties for the longest are broken by earliest
    start, then by smallest period.
    """
    with_runs = find_runs(
        docs.select("doc_id", "text"), RunThresholds(words=6, repeats=4)
    )
    lengths = col("runs.length")
    longest = get("runs", (array_position(lengths, array_max(lengths)) - 1).cast("int"))
    lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return with_runs.withColumn("longest", longest).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        _words_digest("collapsed").alias("collapsed_sha256"),
    )


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's alignment of the two default tokenizers and its link frequency."""
    docs = read_corpus_table(spark, data_dir, "documents")
    aligner = TokenAligner(spark)
    return aligner.summarize(docs, aligner.link_counts(docs))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster at Hamming distance 3."""
    clusters = cluster_by_simhash(
        read_corpus_table(spark, data_dir, "documents"), n=3, max_distance=3
    )
    return clusters.select(
        "doc_id", as_hex(col("simhash")).alias("fingerprint"), "component_id"
    )
