"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sensorgrid.llm.components import connected_components
from sensorgrid.llm.hamming_join import BUCKET_SIZE, find_spanning_edges
from sensorgrid.llm.steps import (
    with_positional_names,
    quoted_col,
    stored,
    materialize_and_clean_up,
    with_computed_columns,
)
from sensorgrid.runtime import get_shuffle_partitions

# Matches the seed of Spark's `xxhash64`, so a shingle has the same hash in SQL.
SEED = 42


def _simhash(text: bytes, n: int) -> bytes:
    """Return the bitwise majority vote of the shingle hashes as eight little-endian bytes."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(n, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(votes > len(hashes) // 2).tobytes()


def with_simhash(docs: DataFrame, n: int = 3, text_col: str = "text") -> DataFrame:
    """Add `simhash`, a long with each bit set if it is set in over half of the shingle hashes.

    Shingles are all word `n`-grams, including duplicates, ASCII-lowercased and joined by single
    spaces. A text with fewer than `n` words is one shingle, and a text that is null or has no words
    hashes to 0. Texts are never truncated. Other columns pass through.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        fingerprints = b"".join(
            _simhash(text, n) for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return [np.frombuffer(fingerprints, "<i8")]

    return with_computed_columns(
        docs, [text_col], compute_fingerprints, "simhash bigint"
    )


def as_hex(simhash: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(simhash)), 16, "0")


def _with_component_min_rank(
    df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Add `first`, the minimum `rank` in each row's component, to materialised `simhash` rows.

    Fingerprints are deduplicated before the search, and results are joined back on a salted key.
    """
    salt = pmod(xxhash64("rank"), lit(get_shuffle_partitions(df.sparkSession)))
    df = df.withColumn("salt", salt)
    salted = df.groupBy("simhash", "salt").agg(F.min("rank").alias("rank"))
    fingerprints = salted.groupBy("simhash").agg(
        F.min("rank").alias("rank"), collect_list("salt")
    )
    fingerprints = stored(fingerprints.toDF("simhash", "rank", "salts"))
    nodes = fingerprints.withColumn("node", struct("rank", "simhash"))
    roots = materialize_and_clean_up(
        lambda: connected_components(
            find_spanning_edges(nodes.select("node"), max_distance, bucket_size)
        )
    )
    min_ranks = nodes.join(
        roots.select("node.simhash", "root"), "simhash", "left"
    ).select(
        "simhash",
        explode("salts").alias("salt"),
        coalesce("root.rank", "rank").alias("first"),
    )
    return df.join(min_ranks.hint("merge"), ["simhash", "salt"])


def _id_sort_key(id_col: str) -> list[Column]:
    return [col(id_col).isNull().alias("unnamed"), col(id_col).alias("id")]


def cluster_by_simhash(
    docs: DataFrame,
    n: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `simhash` and `component_id`, the smallest id in its component.

    Rows are connected if their fingerprints differ in at most `max_distance` bits. The search is
    exact; `bucket_size` only limits the work per bucket. Texts that are null or have no words get
    fingerprint 0 and are clustered like any other. Duplicate rows are preserved, and sharing an id
    does not connect two rows. Rows with null ids are included, but `component_id` is null only if
    every id in the component is null. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        quoted_col(id_col).alias("doc_id"), quoted_col(text_col).alias("text")
    )
    fingerprints = stored(with_simhash(texts, n).drop("text"))
    ranked = fingerprints.withColumn("rank", struct(*_id_sort_key("doc_id")))
    clustered = _with_component_min_rank(ranked, max_distance, bucket_size)
    return clustered.select("doc_id", "simhash", col("first.id").alias("component_id"))


def drop_simhash_duplicates(
    docs: DataFrame,
    n: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `cluster_by_simhash` component.

    The retained row has the component's smallest id. Exact duplicate rows collapse to one row, as
    do all texts without words.
    """
    renamed = with_positional_names(docs)
    id_alias, text_alias = (
        renamed.columns[docs.columns.index(name)] for name in (id_col, text_col)
    )
    rank = struct(*_id_sort_key(id_alias), monotonically_increasing_id().alias("row"))
    ranked = stored(with_simhash(renamed, n, text_alias).withColumn("rank", rank))
    clustered = _with_component_min_rank(
        ranked.select("simhash", "rank"), max_distance, BUCKET_SIZE
    )
    duplicates = clustered.where(col("rank.row") != col("first.row")).select("rank.row")
    deduplicated = ranked.withColumn("row", col("rank.row")).join(
        duplicates, "row", "left_anti"
    )
    return deduplicated.select(*renamed.columns).toDF(*docs.columns)
