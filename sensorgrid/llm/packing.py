"""Pack documents into fixed-length training sequences, splitting only those that do not fit."""

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from sensorgrid.llm.bin_patterns import (
    Pattern,
    best_fit_decreasing,
    reduce_by_dominance,
)
from sensorgrid.llm.steps import map_slices, quoted_col, stored, text_or_empty
from sensorgrid.llm.tokenization import broadcast_encoder
from sensorgrid.llm.words import sizes_to_offsets, concat_ranges
from sensorgrid.runtime import log_metrics, create_local_df

# The n pieces of one length are ranked in salt buckets of size sqrt(n), clamped to this range.
_PIECES_PER_SALT = (128, 16_384)
_SLOTS_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint,"
    " first_sequence bigint, first_offset bigint"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    keep_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Bin-pack all document tokens into sequences of `capacity`, heuristically minimizing their number.

    Each document is tokenized and `end_id` is appended. Documents longer than `capacity` are split
    into pieces, of which only the first may be shorter than `capacity`. Returns one row per piece:
    `doc_id`, `piece` (0-based), `start` within the document, `length`, `ids_crc32` (over the ids as
    little-endian 32-bit integers), `sequence_id`, `offset` within the sequence and, if `keep_ids`
    is set, `ids`.

    A single global plan is computed from the histogram of piece lengths, which has at most
    `capacity` rows. Bins that provably belong to an optimal packing are fixed first, and the rest is
    packed by best-fit decreasing. Pieces are then assigned to slots by their rank within each length.

    A null or empty text yields only `end_id`. Rows with null or duplicate ids are packed normally,
    and ties are broken by a hash of the piece. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = docs.select(
        text_or_empty(text_col).alias("text"),
        quoted_col(id_col).cast("bigint").alias("id"),
    )
    pieces = stored(_pieces(texts, capacity, end_id, tokenizer_path, keep_ids))
    histogram = dict(pieces.groupBy("length").count().collect())
    fixed_bins, remainder = reduce_by_dominance(histogram, capacity)
    plan = fixed_bins + best_fit_decreasing(remainder, capacity)
    n_tokens = sum(length * count for length, count in histogram.items())
    log_metrics(
        "packing",
        sequences=plan.total(),
        fixed_by_dominance=fixed_bins.total(),
        lower_bound=math.ceil(n_tokens / capacity),
    )

    slots = broadcast(
        create_local_df(docs.sparkSession, _generate_slots(plan), _SLOTS_SCHEMA)
    )
    in_rank_range = (col("rank") >= col("first_rank")) & (col("rank") < col("end_rank"))
    assigned_df = (
        _rank_within_length(pieces, histogram)
        .join(slots, "length")
        .where(in_rank_range)
    )
    return assigned_df.select(
        *pieces.drop("ids").columns,
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
        *(["ids"] if keep_ids else []),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return the concatenated `ids` per `sequence_id`, with its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pieces(
    texts: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None,
    keep_ids: bool,
) -> DataFrame:
    encoder_bc = broadcast_encoder(texts.sparkSession, tokenizer_path)

    def tokenize_and_split(texts: pa.Array, doc_ids: pa.Array) -> list:
        token_ids, offsets = encoder_bc.value.encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
        n_full, first_length = np.divmod(np.diff(offsets), capacity)
        n_pieces = n_full + 1
        first_length = first_length + 1
        doc_idx = np.repeat(np.arange(len(texts)), n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.where(piece_idx == 0, first_length[doc_idx], capacity)
        starts = first_length[doc_idx] + piece_idx * capacity - lengths
        piece_offsets = sizes_to_offsets(lengths)
        checksums = [
            zlib.crc32(token_ids[lo:hi])
            for lo, hi in zip(piece_offsets, piece_offsets[1:])
        ]
        columns = [doc_ids.take(doc_idx), piece_idx, starts, lengths, checksums]
        return columns + (
            [pa.LargeListArray.from_arrays(piece_offsets, token_ids)]
            if keep_ids
            else []
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return map_slices(
        texts, tokenize_and_split, schema + (", ids array<int>" if keep_ids else "")
    )


def _generate_slots(plan: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOTS_SCHEMA` rows that map each length's rank ranges to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            end_rank = next_rank[length] + per_sequence * n_sequences
            yield length, next_rank[
                length
            ], end_rank, per_sequence, first_sequence, offset
            next_rank[length] = end_rank
            offset += per_sequence * length
        first_sequence += n_sequences


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a 0-based `rank` within each length, salting to avoid sending a whole length to one task."""
    counts = np.array(
        [histogram.get(length, 1) for length in range(max(histogram, default=0) + 1)]
    )
    n_salts = np.ceil(counts / np.sqrt(counts).clip(*_PIECES_PER_SALT)).astype(np.int64)
    key_cols = ["doc_id", "piece", "start", "ids_crc32"]
    salt = pmod(xxhash64(*key_cols), get(lit(n_salts), col("length").cast("int")))
    salted_df = pieces.withColumn("salt", salt)
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    buckets = salted_df.groupBy("length", "salt").count()
    buckets = buckets.select(
        "length", "salt", (running_total - col("count")).alias("before")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "salt").orderBy(*key_cols)
    )
    return salted_df.join(buckets, ["length", "salt"]).withColumn(
        "rank", col("before") + rank_in_bucket - 1
    )
