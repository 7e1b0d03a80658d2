"""Remove passages that occur more than once in a corpus, using seed-and-extend matching.

1. Winnowing assigns each word window an anchor: its k-gram with the minimum hash. Identical windows
   have identical anchors, and adjacent windows usually share one, so anchors are sparse.
2. An anchor that occurs more than once is a seed. Only seeds are shuffled, each with the words of
   the windows that selected it, and grouped with the other occurrences of the same anchor.
3. Within a group, matches are extended word by word in both directions. Occurrences are sorted by
   context and compared with their neighbours, which resolves all pairs without enumerating them.
4. Extensions that reach the window length are merged into the maximal repeats of each document.

A skewed anchor is salted into several parts. Each part then also emits 128-bit digests of its
distinct windows, and windows whose digest appears in more than one part are repeats too.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from sensorgrid.llm.steps import (
    map_slices,
    quoted_col,
    slice_by_bytes,
    stored,
    materialize_and_clean_up,
    text_or_empty,
)
from sensorgrid.llm.words import Words, ngram_hashes, merge_spans, sizes_to_offsets

SEEDS_PER_PART = 512

_SPANS_TYPE = "array<struct<start: int, end: int>>"
# Rows that match on both columns have the same text, and therefore the same repeats.
_DOCUMENT_KEY_COLUMNS = ["key", "check"]


@dataclass(frozen=True)
class _Anchors:
    """Anchors and the word range `first` to `end` of their windows, as indices into `Words`."""

    text: np.ndarray
    hash: np.ndarray
    at: np.ndarray
    first: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class _RepeatMatcher:
    """The matching steps that run on batches of texts and seeds."""

    window: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """The maximum number of words in a window on either side of its anchor."""
        return self.window - self.anchor_words

    def winnow(self, words: Words) -> _Anchors:
        """Select the anchor of every window, breaking hash ties by earliest position."""
        gram_hashes = ngram_hashes(words.hashes(), self.anchor_words)
        owners = words.owners
        minima = gram_hashes >> 32 << 32 | np.arange(len(gram_hashes), dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts = np.flatnonzero(owners[: len(minima)] == owners[self.window - 1 :])
        selected = minima[starts].astype(np.uint32).astype(np.int64)
        first_idx = np.flatnonzero(np.diff(selected, prepend=-1))
        last_idx = np.flatnonzero(np.diff(selected, append=-1))
        anchor_pos = selected[first_idx]
        hashes = gram_hashes[anchor_pos].view(np.int64)
        return _Anchors(
            owners[anchor_pos],
            hashes,
            anchor_pos,
            starts[first_idx],
            starts[last_idx] + self.window,
        )

    def anchors(self, texts: pa.Array, *key_columns: pa.Array) -> list:
        """Return each anchor's document key, hash and word position in the document."""
        anchors = self.winnow(words := Words.of(texts))
        positions = anchors.at - words.offsets[anchors.text]
        return [
            *(column.take(anchors.text) for column in key_columns),
            anchors.hash,
            positions,
        ]

    def flanked(
        self, texts: pa.Array, seeds: pa.ListArray, *key_columns: pa.Array
    ) -> list:
        """Return each seed's snippet, group, split flag, start, anchor offset and document key."""
        anchors = self.winnow(words := Words.of(texts))
        text_idx = np.repeat(np.arange(len(texts)), seeds.value_lengths())
        positions, salts = (field.to_numpy() for field in seeds.flatten().flatten())
        anchor_idx = np.searchsorted(anchors.at, words.offsets[text_idx] + positions)
        first_word = anchors.first[anchor_idx]
        byte_ranges = zip(
            words.starts[first_word].tolist(),
            words.ends[anchors.end[anchor_idx] - 1].tolist(),
        )
        return [
            [words.data[start:end] for start, end in byte_ranges],
            anchors.hash[anchor_idx] + salts,
            salts > 0,
            first_word - words.offsets[text_idx],
            anchors.at[anchor_idx] - first_word,
            *(column.take(text_idx) for column in key_columns),
        ]

    def extend(self, snippets: pa.Array, groups: pa.Array, *columns: pa.Array) -> list:
        """Find repeated spans in complete seed groups and emit window digests for salted groups.

        Returns the document key, start, end and digest, which is null for a confirmed repeat.
        """
        is_salted, first_word, anchor_offsets = (
            column.to_numpy(zero_copy_only=False) for column in columns[:3]
        )
        words = Words.of(snippets)
        window_ids = self._kinds_of_windows(words, anchor_offsets)
        is_repeated = (window_ids > 0) & (
            np.bincount(window_ids.ravel())[window_ids] > 1
        )
        # Every window of a seed contains its anchor, so the repeated ones form a single span.
        matched_rows = np.flatnonzero(is_repeated.any(axis=1))
        min_left = is_repeated[matched_rows].argmax(axis=1)
        max_left = self.reach - is_repeated[matched_rows, ::-1].argmax(axis=1)

        digest_rows, digest_left = np.nonzero((window_ids > 0) & is_salted[:, None])
        dedup_keys = (
            window_ids[digest_rows, digest_left] * len(groups)
            + _run_ids(groups)[digest_rows]
        )
        _, unique_idx = np.unique(dedup_keys, return_index=True)
        digest_rows = digest_rows[unique_idx]
        digest_left = digest_left[unique_idx]
        hashes = words.hashes() if len(digest_rows) else None
        starts = (
            words.offsets[digest_rows] + anchor_offsets[digest_rows] - digest_left
        ).tolist()
        digests = [
            xxh3_128_digest(hashes[start : start + self.window]) for start in starts
        ]

        rows = np.append(matched_rows, digest_rows)
        anchor_pos = (first_word + anchor_offsets)[rows]
        return [
            *(column.take(rows) for column in columns[3:]),
            anchor_pos - np.append(max_left, digest_left),
            anchor_pos - np.append(min_left, digest_left) + self.window,
            [None] * len(matched_rows) + digests,
        ]

    def _kinds_of_windows(self, words: Words, anchor_offsets: np.ndarray) -> np.ndarray:
        """Return window ids, indexed by seed and by number of words left of the anchor.

        Identical windows share an id, and 0 means there is no such window. Two windows are
        identical if the match between their seeds extends far enough in both directions.
        """
        anchor_pos = words.offsets[:-1] + anchor_offsets
        left_sizes = np.arange(self.reach + 1)
        context = _SeedContext(words)
        left = context.extended(anchor_pos[:, None] - 1 - left_sizes)
        right = context.extended(anchor_pos[:, None] + np.arange(self.window))
        window_ids = np.zeros((len(anchor_pos), len(left_sizes)), np.int64)
        for n_left in left_sizes:
            n_right = self.window - n_left
            in_bounds = (n_left <= anchor_offsets) & (
                n_right <= words.counts - anchor_offsets
            )
            match_keys = left.classes(n_left) * len(anchor_pos) + right.classes(n_right)
            window_ids[in_bounds, n_left] = (
                1
                + n_left * len(anchor_pos)
                + np.unique_inverse(match_keys[in_bounds])[1]
            )
        return window_ids


@dataclass(frozen=True)
class _SeedExtension:
    """Seeds sorted by their context on one side, with the common prefix length of neighbours."""

    order: np.ndarray
    shared: np.ndarray

    def classes(self, n_words: int) -> np.ndarray:
        """Return a class id per seed, shared by seeds whose contexts match for `n_words` words."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = sizes_to_offsets(self.shared < n_words)
        return class_ids


class _SeedContext:
    """The encoded words surrounding a batch of seeds."""

    def __init__(self, words: Words) -> None:
        self._codes = words.encoded()[0]
        self._offsets = words.offsets

    def extended(self, positions: np.ndarray) -> _SeedExtension:
        """Extend matches along each seed's row of word positions, which may be out of bounds."""
        in_bounds = (positions >= self._offsets[:-1, None]) & (
            positions < self._offsets[1:, None]
        )
        contexts = np.where(in_bounds, self._codes.take(positions, mode="clip"), -1)
        order = np.argsort(
            contexts.view(f"V{contexts.itemsize * contexts.shape[1]}").ravel()
        )
        is_equal = contexts[order[1:]] == contexts[order[:-1]]
        return _SeedExtension(
            order, np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)
        )


def _run_ids(values: pa.Array) -> np.ndarray:
    """Return, for each element, the index of its run of consecutive equal values."""
    return sizes_to_offsets(np.diff(values.to_numpy()) != 0)


def _slice_at_group_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch seeds, which must be sorted by `group`, so that no group spans two batches."""
    buffer = None
    for batch in slice_by_bytes(batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        groups = buffer["group"].to_numpy()
        if boundary := np.searchsorted(groups, groups[-1]):
            yield buffer.slice(0, boundary)
            buffer = buffer.slice(boundary)
    if buffer is not None:
        yield buffer


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    anchor_words: int = 12,
    id_col: str = "doc_id",
    text_col: str = "text",
    seeds_per_part: int = SEEDS_PER_PART,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs at another position.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including those within one document, and all are detected on the original input.
    Returns, per row, `doc_id`, `n_words`, `n_removed`, the maximal `repeats` (zero-based word
    offsets, end exclusive) and the `text` with those repeats removed.

    Null text is treated as empty. Rows with null or duplicate ids are ordinary documents, so
    duplicate rows count as repeats of each other. Other columns are ignored, and empty input
    returns no rows. `anchor_words` and `seeds_per_part` affect only performance.
    """
    matcher = _RepeatMatcher(window, min(anchor_words, window))
    doc_id = quoted_col(id_col).cast("bigint")
    text = text_or_empty(text_col)
    keyed_docs = docs.select(
        text.alias("text"),
        doc_id.alias("doc_id"),
        coalesce(doc_id, xxhash64(text)).alias("key"),
        F.hash(text).alias("check"),
    )
    spans = materialize_and_clean_up(
        lambda: _find_repeated_spans(keyed_docs, matcher, seeds_per_part)
    )

    def remove_spans(texts: pa.Array, ids: pa.Array, spans: pa.Array) -> list:
        words = Words.of(texts)
        pairs = list(
            zip(*(field.to_numpy().tolist() for field in spans.flatten().flatten()))
        )
        offsets = sizes_to_offsets(
            spans.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        repeats = [
            merge_spans(pairs[low:high]) for low, high in zip(offsets, offsets[1:])
        ]
        n_removed = [
            sum(end - start for start, end in doc_spans) for doc_spans in repeats
        ]
        cleaned_texts = [
            words.without(text_idx, doc_spans)
            for text_idx, doc_spans in enumerate(repeats)
        ]
        return [ids, words.counts, n_removed, repeats, cleaned_texts]

    return map_slices(
        keyed_docs.join(
            spans.hint("shuffle_hash"), _DOCUMENT_KEY_COLUMNS, "left"
        ).select("text", "doc_id", "spans"),
        remove_spans,
        f"doc_id bigint, n_words bigint, n_removed bigint, repeats {_SPANS_TYPE}, text string",
    )


def _find_seeds(
    docs: DataFrame, matcher: _RepeatMatcher, seeds_per_part: int
) -> DataFrame:
    """Return each document's `seeds`: word position `place` and salt `part` (0 if unsalted)."""
    schema = "key bigint, check int, anchor bigint, place int"
    anchors = stored(
        map_slices(docs.select("text", *_DOCUMENT_KEY_COLUMNS), matcher.anchors, schema)
    )
    # Joining against a materialised table lets AQE split the partition of a skewed anchor.
    repeated_anchors = stored(anchors.groupBy("anchor").count().where("count > 1"))
    n_parts = ceil(col("count") / seeds_per_part)
    salt = when(
        n_parts > 1, pmod(xxhash64(*_DOCUMENT_KEY_COLUMNS, "place"), n_parts) + 1
    ).otherwise(0)
    seeds_by_doc = anchors.join(
        repeated_anchors.hint("shuffle_hash"), "anchor"
    ).groupBy(*_DOCUMENT_KEY_COLUMNS)
    return seeds_by_doc.agg(
        collect_set(struct("place", salt.alias("part"))).alias("seeds")
    )


def _find_repeated_spans(
    docs: DataFrame, matcher: _RepeatMatcher, seeds_per_part: int
) -> DataFrame:
    """Return each document's `spans` of repeated words, which may overlap."""
    seeds = materialize_and_clean_up(lambda: _find_seeds(docs, matcher, seeds_per_part))
    snippets = map_slices(
        docs.join(seeds.hint("shuffle_hash"), _DOCUMENT_KEY_COLUMNS).select(
            "text", "seeds", *_DOCUMENT_KEY_COLUMNS
        ),
        matcher.flanked,
        "words string, group bigint, split boolean, first int, lead int, key bigint, check int",
    )
    candidates = map_slices(
        snippets.repartition("group").sortWithinPartitions("group"),
        matcher.extend,
        "key bigint, check int, start int, end int, digest binary",
        cut=_slice_at_group_boundaries,
    )
    candidates = stored(candidates)
    hashed_windows = candidates.where("digest IS NOT NULL")
    repeated_digests = stored(
        hashed_windows.groupBy("digest").count().where("count > 1")
    )
    repeats = candidates.where("digest IS NULL").unionByName(
        hashed_windows.join(repeated_digests, "digest", "left_semi")
    )
    return repeats.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
