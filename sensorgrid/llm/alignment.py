"""Align the tokens that two tokenizers produce for the same texts.

Distilling a model into one with a different vocabulary, or transferring token labels between them,
requires the boundaries that both tokenizers share and a mapping between their tokens. Shared
boundaries split both sequences into groups that decode to the same bytes. The pair of tokens that
ends a group is called a link.
"""

from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sensorgrid.llm.steps import (
    map_slices,
    quoted_col,
    text_or_empty,
    with_computed_columns,
)
from sensorgrid.llm.tokenization import (
    DEFAULT_SENTENCEPIECE_MODEL,
    DEFAULT_TOKENIZER,
    ChunkEncoder,
    SentencePieceEncoder,
    TextEncoder,
    resolve_tokenizer_path,
)
from sensorgrid.llm.words import to_utf8_buffer, sizes_to_offsets, strings_from_buffer
from sensorgrid.runtime import broadcast_object

ALIGNMENT_COLUMNS = ("ids_a", "ids_b", "sizes_a", "sizes_b")

# Long documents are split into lanes (segments merged in parallel) of about this many tokens, so
# that they do not become stragglers in the vectorized merge.
_TOKENS_PER_LANE = 64
_SUMMARY_SCHEMA = """
    doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint,
    count_sum bigint, groups_sha256 string"""


@dataclass(frozen=True)
class _Tokens:
    """Flattened tokens of a batch of texts; `faithful` flags texts that round-trip losslessly."""

    ids: np.ndarray
    n_bytes: np.ndarray
    counts: np.ndarray
    faithful: np.ndarray

    @classmethod
    def of(cls, encoder: ChunkEncoder, texts: pa.Array) -> "_Tokens":
        ids, offsets = encoder.encode(texts)
        data, byte_offsets = to_utf8_buffer(encoder.spellings.take(ids))
        decoded = strings_from_buffer(data, byte_offsets[offsets])
        is_lossless = pc.equal(decoded, texts).to_numpy(zero_copy_only=False)
        return cls(ids, np.diff(byte_offsets), np.diff(offsets), is_lossless)

    def only(self, text_mask: np.ndarray) -> "_Tokens":
        token_mask = np.repeat(text_mask, self.counts)
        return _Tokens(
            self.ids[token_mask],
            self.n_bytes[token_mask],
            self.counts * text_mask,
            self.faithful,
        )


def find_shared_boundaries(
    ends_a: np.ndarray, ends_b: np.ndarray, doc_starts_a: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the A and B tokens that end at the same byte offset.

    `ends_a` and `ends_b` are the tokens' end offsets in the concatenated documents, and
    `doc_starts_a` is the index of each document's first A token. This is a vectorized two-pointer
    merge, with both pointers of every lane held in one state array. Each iteration links tokens
    with equal end offsets, advances any pointer that is not ahead, and drops finished lanes.
    """
    candidate_splits = np.arange(_TOKENS_PER_LANE, len(ends_a), _TOKENS_PER_LANE)
    is_shared = (
        ends_b[np.searchsorted(ends_b, ends_a[candidate_splits - 1])]
        == ends_a[candidate_splits - 1]
    )
    starts_a = np.union1d(
        np.append(doc_starts_a, len(ends_a)), candidate_splits[is_shared]
    )
    starts_b = np.searchsorted(ends_b, np.append(0, ends_a)[starts_a[:-1]], "right")
    state = np.stack([starts_a[:-1], starts_b, starts_a[1:]])
    matches = np.full(len(ends_a), -1)
    while state.size:
        a, b, stop = state
        offset_diff = ends_a[a] - ends_b[b]
        matches[a] = np.where(offset_diff == 0, b, -1)
        a += offset_diff <= 0
        b += offset_diff >= 0
        if not (is_active := a < stop).all():
            state = state[:, is_active]
    matched_a = np.flatnonzero(matches >= 0)
    return matched_a, matches[matched_a]


@dataclass(frozen=True)
class _Alignment:
    """Both tokenizations of a batch of texts, with the indices of each group's last tokens."""

    a: _Tokens
    b: _Tokens
    lasts_a: np.ndarray
    lasts_b: np.ndarray

    @classmethod
    def of(
        cls, encoders: tuple[ChunkEncoder, ChunkEncoder], texts: pa.Array
    ) -> "_Alignment":
        prefixed = pc.utf8_replace_slice(texts.cast(pa.large_string()), 0, 0, " ")
        a, b = (_Tokens.of(encoder, prefixed) for encoder in encoders)
        is_valid = a.faithful & b.faithful & (pc.binary_length(texts).to_numpy() > 0)
        a, b = a.only(is_valid), b.only(is_valid)
        ends = np.cumsum(a.n_bytes), np.cumsum(b.n_bytes)
        return cls(a, b, *find_shared_boundaries(*ends, sizes_to_offsets(a.counts)))

    @property
    def groups(self) -> np.ndarray:
        """The start offset of each text's groups, followed by the final end offset."""
        return np.searchsorted(self.lasts_a, sizes_to_offsets(self.a.counts))

    @property
    def sizes(self) -> list[np.ndarray]:
        """The number of A tokens and of B tokens in each group."""
        return [
            np.diff(last_indices, prepend=-1)
            for last_indices in (self.lasts_a, self.lasts_b)
        ]

    @property
    def links(self) -> pa.Array:
        """The two token ids of each link, packed into one int64 key."""
        return pa.array(_pair_keys(self.a.ids[self.lasts_a], self.b.ids[self.lasts_b]))

    def digests(self) -> list[str]:
        """Return the SHA-256 digest of each text's groups, or '' if it has none."""
        separators = ",|;"
        run_lengths = np.column_stack(self.sizes).ravel()
        is_a = np.repeat(np.tile([True, False], len(self.lasts_a)), run_lengths)
        codes = np.empty(len(is_a), np.int32)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = (
            self.a.ids,
            self.b.ids,
        )
        codes *= len(separators)
        codes[np.cumsum(run_lengths) - 1] += np.tile(
            np.int32([1, 2]), len(self.lasts_a)
        )
        encoded = pa.array(codes).dictionary_encode()
        token_ids, separator_indices = np.divmod(
            encoded.dictionary.to_numpy(), len(separators)
        )
        serialized = pc.binary_join_element_wise(
            pa.array(token_ids).cast(pa.string()),
            pa.array(list(separators)).take(separator_indices),
            "",
        )
        data, offsets = to_utf8_buffer(serialized.take(encoded.indices))
        text_offsets = offsets[sizes_to_offsets(self.a.counts + self.b.counts)].tolist()
        return [
            sha256(data[i : j - 1]).hexdigest() if j > i else ""
            for i, j in pairwise(text_offsets)
        ]


def _pair_keys(id_a: np.ndarray, id_b: np.ndarray) -> np.ndarray:
    return id_a.astype(np.int64) << 32 | id_b


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))


class TokenAligner:
    """Aligns A, a byte-level tokenizer from the `tokenizers` library, with B, a SentencePiece model.

    See `resolve_tokenizer_path` for the defaults. B prepends a space to each text, so A's input
    gets one too. Neither adds special tokens, and special-token strings are treated as plain text.
    Each method tokenizes within the existing partitions; tokens are never persisted or shuffled.

    A text that is null or empty, or that does not round-trip byte for byte through both tokenizers,
    has no tokens. Rows are aligned independently and without truncation, including duplicates and
    rows with no id; text length is limited only by worker memory. Empty input gives empty output.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str | None = None,
        sentencepiece_path: str | None = None,
    ) -> None:
        tokenizer_json = resolve_tokenizer_path(
            tokenizer_path, DEFAULT_TOKENIZER
        ).read_text("utf-8")
        model = resolve_tokenizer_path(
            sentencepiece_path, DEFAULT_SENTENCEPIECE_MODEL
        ).read_bytes()
        encoders = TextEncoder(
            tokenizer_json, specials_as_text=True
        ), SentencePieceEncoder(model)
        self._encoders = broadcast_object(spark, encoders)

    def align(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add token ids (`ids_a`, `ids_b`) and token counts per group (`sizes_a`, `sizes_b`).

        Existing columns with these names are replaced, and all others pass through.
        """
        encoders = self._encoders

        def align_batch(texts: pa.Array) -> list[pa.Array]:
            alignment = _Alignment.of(encoders.value, texts)
            ids = [
                _to_list_array(sizes_to_offsets(tokens.counts), tokens.ids)
                for tokens in (alignment.a, alignment.b)
            ]
            return [
                *ids,
                *(_to_list_array(alignment.groups, sizes) for sizes in alignment.sizes),
            ]

        added_schema = ", ".join(f"{name} array<int>" for name in ALIGNMENT_COLUMNS)
        return with_computed_columns(docs, [text_col], align_batch, added_schema)

    def link_counts(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Build a vocabulary mapping: each linked `id_a` and `id_b` with its `count` over all rows.

        `is_best` flags the highest count for each B id, including ties. Counts are pre-aggregated
        before the shuffle. In every link one token is a suffix of the other, so the row count is
        roughly bounded by the total bytes in both vocabularies, regardless of corpus size.
        """
        encoders = self._encoders

        def count_links(texts: pa.Array) -> list:
            keys, counts = pc.value_counts(
                _Alignment.of(encoders.value, texts).links
            ).flatten()
            return [*np.divmod(keys.to_numpy(), 2**32), counts]

        texts = docs.select(text_or_empty(text_col).alias("text"))
        partial_counts = map_slices(
            texts, count_links, "id_a int, id_b int, count bigint"
        )
        counts = partial_counts.groupBy("id_a", "id_b").agg(
            F.sum("count").alias("count")
        )
        max_count = F.max("count").over(Window.partitionBy("id_b"))
        return counts.withColumn("is_best", col("count") == max_count)

    def summarize(
        self,
        docs: DataFrame,
        counts: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row's `doc_id`, alignment sizes and link frequencies from `link_counts`.

        The sizes are `n_a`, `n_b`, `n_groups` and `n_links`. `n_best` is the number of links that
        are the most frequent for their B id. `count_sum` is the total count of the row's links,
        using 0 for links missing from `counts`. `groups_sha256` is the digest of the groups
        serialized as `a1,a2|b1;a3|b2,b3`. A row without tokens gets zeros and ''. Other columns are
        ignored. `counts` is broadcast because its size is bounded by the vocabularies.
        """
        table = counts.select(
            "id_a", "id_b", "count", col("is_best").cast("int")
        ).toArrow()
        id_a, id_b, *stats = (column.to_numpy() for column in table.columns)
        keys = np.append(_pair_keys(id_a, id_b), np.iinfo(np.int64).max)
        lookup = np.stack([keys, *(np.append(stat, 0) for stat in stats)])[
            :, keys.argsort()
        ]
        encoders, lookup = self._encoders, docs.sparkSession.sparkContext.broadcast(
            lookup.copy()
        )

        def summarize_batch(texts: pa.Array, ids: pa.Array) -> list:
            alignment, (lookup_keys, count, is_best) = (
                _Alignment.of(encoders.value, texts),
                lookup.value,
            )
            links = alignment.links.dictionary_encode()
            group_offsets = alignment.groups
            distinct_keys = links.dictionary.to_numpy()
            codes = links.indices.to_numpy()
            indices = np.searchsorted(lookup_keys, distinct_keys)
            indices[lookup_keys[indices] != distinct_keys] = -1
            sums = [
                np.diff(sizes_to_offsets(stat[indices][codes])[group_offsets])
                for stat in (is_best, count)
            ]
            sizes = (
                alignment.a.counts,
                alignment.b.counts,
                np.diff(group_offsets),
                np.diff(group_offsets),
            )
            return [ids, *sizes, *sums, alignment.digests()]

        input_df = docs.select(
            text_or_empty(text_col), quoted_col(id_col).cast("bigint")
        ).toDF("text", "id")
        return map_slices(input_df, summarize_batch, _SUMMARY_SCHEMA)
