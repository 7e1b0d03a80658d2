"""Detect and remove corpus passages that match benchmark items."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    struct,
)

from sensorgrid.llm.steps import (
    with_positional_names,
    collect_shards,
    stored,
    text_digest,
    text_or_empty,
    with_computed_columns,
)
from sensorgrid.llm.suffix_automaton import SuffixAutomaton
from sensorgrid.llm.words import NOT_PUNCTUATION, Words, merge_spans
from sensorgrid.runtime import IterationCheckpointer, broadcast_object

# An automaton uses roughly 100 times as much memory as the text it indexes.
SHARD_BYTES = 2 * 2**20

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_FINDINGS_SCHEMA = (
    f"n_words bigint, n_hit bigint, longest_match int, spans {_SPANS_TYPE}, items array<string>,"
    " clean_text string"
)


@dataclass(frozen=True)
class MatchThresholds:
    """A match qualifies if it has at least `words` words or a `coverage` fraction of its item."""

    words: int = 10
    coverage: float = 1.0

    def window(self, item_words: int) -> int:
        """Return the minimum qualifying match length for an item of `item_words` words."""
        return max(1, min(self.words, math.ceil(self.coverage * item_words)))


class _BenchmarkIndex:
    """Suffix automaton and vocabulary for one shard of benchmark items."""

    def __init__(self, items: pa.Table, thresholds: MatchThresholds) -> None:
        words = Words.of(items["text"].combine_chunks(), NOT_PUNCTUATION)
        token_ids, self.vocabulary = words.encoded(lower=True)
        self.pairs = pa.array(np.unique(self._pairs_of(token_ids)))
        sequences = np.split(token_ids, words.offsets[1:-1])
        self.automaton = SuffixAutomaton(
            (item_id, sequence.tolist(), thresholds.window(len(sequence)))
            for item_id, sequence in zip(items["item"].to_pylist(), sequences)
        )

    def _pairs_of(self, token_ids: np.ndarray) -> np.ndarray:
        return (
            token_ids[:-1].astype(np.int64) * (len(self.vocabulary) + 1) + token_ids[1:]
        )

    def _stretches(
        self, token_ids: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of runs whose bigrams all occur in the benchmark shard.

        A match cannot cross a run boundary, so each run can be scanned independently.
        """
        continues_run = np.zeros(len(token_ids) + 1, bool)
        continues_run[1:-1] = pc.is_in(pa.array(self._pairs_of(token_ids)), self.pairs)
        continues_run[1:-1] &= text_indices[1:] == text_indices[:-1]
        in_vocab = token_ids >= 0
        return (
            np.flatnonzero(in_vocab & ~continues_run[:-1]),
            np.flatnonzero(in_vocab & ~continues_run[1:]) + 1,
        )

    def stream(
        self, words: Words, longest_match: np.ndarray
    ) -> Iterator[tuple[int, int, int, set]]:
        """Yield (text index, start, end, item ids) for each matching window.

        Also updates each text's entry in `longest_match` in place.
        """
        token_ids, batch_vocab = words.encoded(lower=True)
        token_ids = (
            pc.index_in(batch_vocab, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[token_ids]
        )
        text_indices = words.owners
        automaton = self.automaton
        starts, ends = self._stretches(token_ids, text_indices)
        longest_match[text_indices[starts]] = np.maximum(
            longest_match[text_indices[starts]], 1
        )
        # A single-word run is a match of length 1, so scan it only if it is a complete window.
        needs_scan = (ends - starts > 1) | np.isin(
            token_ids[starts], automaton.one_word_windows
        )
        starts = starts[needs_scan]
        ends = ends[needs_scan]
        run_texts = text_indices[starts]
        token_ids = token_ids.tolist()
        offsets = starts - words.offsets[run_texts]
        for text_idx, offset, start, end in np.column_stack(
            [run_texts, offsets, starts, ends]
        ).tolist():
            max_len = 0
            for match_end, (state, match_len) in enumerate(
                automaton.walk(token_ids[start:end]), offset + 1
            ):
                max_len = max(max_len, match_len)
                if match_len >= automaton.shortest_window:
                    for length, items in automaton.windows_ending(state, match_len):
                        yield text_idx, match_end - length, match_end, items
            longest_match[text_idx] = max(longest_match[text_idx], max_len)

    def add_findings(
        self, texts: pa.Array, longest_match: pa.Array, spans: pa.Array, items: pa.Array
    ) -> list:
        """Merge this shard's matches with earlier findings into the `_FINDINGS_SCHEMA` columns."""
        words = Words.of(texts, NOT_PUNCTUATION)
        longest_match = longest_match.to_numpy().copy()
        spans = [
            [(span["start"], span["end"]) for span in row] for row in spans.to_pylist()
        ]
        items = [set(row) for row in items.to_pylist()]
        for text_idx, start, end, item_ids in self.stream(words, longest_match):
            spans[text_idx].append((start, end))
            items[text_idx] |= item_ids
        spans = [merge_spans(row) for row in spans]
        n_hit = [sum(end - start for start, end in row) for row in spans]
        clean_texts = [
            words.without(text_idx, row) if row else None
            for text_idx, row in enumerate(spans)
        ]
        return [
            words.counts,
            n_hit,
            longest_match,
            spans,
            [sorted(row - {None}) for row in items],
            clean_texts,
        ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Match each document against `benchmark` (`item_id`, `text`) using a suffix automaton.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Adds the
    following columns, replacing any existing columns of the same name:

    - `n_words`: the word count;
    - `n_hit`: the number of words inside matches that meet `thresholds`;
    - `longest_match`: the length of the longest word sequence shared with a single item;
    - `spans`: the maximal ranges of matched words, zero-based and end-exclusive;
    - `items`: the ids of the matched items, sorted as strings;
    - `clean_text`: the text with the spans removed, or null if there are no spans.

    A null text has no words, and an item with no words matches nothing. An item with a null id
    still matches but is omitted from `items`; duplicate item ids are listed once. Duplicate
    documents get identical results. Texts are never truncated, and other columns pass through.
    Empty input returns no rows, and an empty benchmark produces no matches.

    A benchmark of up to `shard_bytes` takes one pass and no shuffle. A larger one is broadcast one
    shard at a time, with one pass per shard. Only findings, never texts, are checkpointed between
    passes, and the final pass joins them back to the documents.
    """
    items = benchmark.select(
        col("item_id").cast("string").alias("item"), text_or_empty("text").alias("text")
    )
    texts = docs.select(text_or_empty(text_col).alias("text"))
    index = prior_findings = None
    with IterationCheckpointer() as checkpointer:
        for shard in collect_shards(items, octet_length("text") + 8, shard_bytes):
            if index is not None:
                prior_findings = checkpointer.store(
                    _findings_by_text(texts, index, prior_findings)
                )
                index.destroy()
            index = broadcast_object(
                docs.sparkSession, _BenchmarkIndex(shard, thresholds)
            )
        if prior_findings is None:
            return _search_shard(docs.withColumns(_empty_findings()), text_col, index)
        # Pack the findings into a struct named after an output column, since any other name could
        # collide with a pass-through column.
        packed_findings = stored(prior_findings).select(struct("*").alias("spans"))
    join_condition = text_digest(text_or_empty(text_col)) == col("spans.digest")
    prior_cols = {
        name: coalesce(col("spans")[name], default)
        for name, default in _empty_findings().items()
    }
    joined = docs.drop("spans").join(packed_findings, join_condition, "left")
    return _search_shard(joined.withColumns(prior_cols), text_col, index)


def _empty_findings() -> dict[str, Column]:
    return {
        "longest_match": lit(0),
        "spans": array().cast(_SPANS_TYPE),
        "items": array().cast("array<string>"),
    }


def _search_shard(docs: DataFrame, text_col: str, index: Broadcast) -> DataFrame:
    """Search one shard's `index` and merge its matches into the findings already in `docs`."""
    input_cols = [text_col, *_empty_findings()]
    return with_computed_columns(
        docs,
        input_cols,
        lambda *arrays: index.value.add_findings(*arrays),
        _FINDINGS_SCHEMA,
    )


def _findings_by_text(
    texts: DataFrame, index: Broadcast, prior_findings: DataFrame | None
) -> DataFrame:
    """Merge one shard's findings with `prior_findings`, one row per matched text `digest`."""
    findings = _search_shard(texts.withColumns(_empty_findings()), "text", index).where(
        "longest_match > 0"
    )
    findings = findings.select(
        text_digest(col("text")).alias("digest"), *_empty_findings()
    )
    # Duplicate texts have identical findings, so each set holds at most two arrays.
    array_aggs = (flatten(collect_set(name)).alias(name) for name in ("spans", "items"))
    combined = (
        findings if prior_findings is None else findings.unionByName(prior_findings)
    )
    return combined.groupBy("digest").agg(
        F.max("longest_match").alias("longest_match"), *array_aggs
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_hit_share: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from each document's text.

    A document is dropped as mostly benchmark content if the fraction of its words inside spans
    exceeds `max_hit_share`. Documents with no spans (including null texts) and all other columns
    are left unchanged.
    """
    renamed = with_positional_names(docs)
    renamed_text_col = renamed.columns[docs.columns.index(text_col)]
    findings = find_contamination(renamed, benchmark, thresholds, renamed_text_col)
    retained = findings.where(col("n_hit") <= max_hit_share * col("n_words"))
    cleaned = retained.withColumn(
        renamed_text_col, coalesce("clean_text", renamed_text_col)
    )
    return cleaned.select(renamed.columns).toDF(*docs.columns)
