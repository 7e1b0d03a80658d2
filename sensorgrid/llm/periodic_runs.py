"""Detect periodic runs (tandem repeats): spans where a phrase or passage repeats consecutively.

Detection uses seed-and-extend. A run of period q matches itself on the diagonal at lag q. Seeds are
pairs of equal k-grams within a document, where k is the run's guaranteed self-overlap. The overlap
grows with the period, so periods are searched in bands, each with its own k and no period above k.
A k-gram then contains a full period, and its next occurrence in a run is exactly one period later.
Pairing consecutive occurrences is therefore enough to find every run, and it keeps the number of
seeds linear rather than quadratic, even when one word repeats a million times.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorgrid.llm.steps import with_computed_columns
from sensorgrid.llm.words import Words, merge_spans

RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"

Run = tuple[int, int, int]


@dataclass(frozen=True)
class RunThresholds:
    """Minimum length (`words`) and minimum number of full periods (`repeats`) for a run."""

    words: int = 6
    repeats: int = 4

    def __post_init__(self) -> None:
        if self.repeats < 2:
            raise ValueError(
                f"a run repeats its period at least twice, not {self.repeats} times"
            )

    def overlap(self, period: int) -> int:
        """Return the minimum number of words in a run that match the word one period later."""
        return max(self.words, self.repeats * period) - period

    def least_overlap(self, min_period: int) -> int:
        """Return the overlap guaranteed for all periods of at least `min_period`."""
        return min(
            map(self.overlap, range(min_period, max(min_period, self.words) + 1))
        )


@dataclass(frozen=True)
class _GramIndex:
    """Positions (`places`) of k-grams repeated within a document, sorted by k-gram and position.

    Equal k-grams in the same document share an id in `names`. Ids are ranks rather than hashes, so
    collisions are impossible.
    """

    k: int
    places: np.ndarray
    names: np.ndarray

    @classmethod
    def of(cls, k: int, positions: np.ndarray, keys: np.ndarray) -> "_GramIndex":
        order = np.argsort(keys, kind="stable")
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        is_repeated = ~(is_boundary[:-1] & is_boundary[1:])
        return cls(
            k, positions[order][is_repeated], np.cumsum(is_boundary[:-1])[is_repeated]
        )

    def lengthened(self, k: int, doc_ends: np.ndarray) -> "_GramIndex":
        """Extend the index to length `k` by prefix doubling, keying each gram on two shorter ones."""
        index = self
        while index.k < k:
            step = min(index.k, k - index.k)
            gram_ids = np.zeros(len(doc_ends), np.int64)
            gram_ids[index.places] = index.names
            positions = index.places[
                index.places + index.k + step <= doc_ends[index.places]
            ]
            positions = positions[gram_ids[positions + step] > 0]
            keys = (
                gram_ids[positions] * (len(doc_ends) + 1) + gram_ids[positions + step]
            )
            index = _GramIndex.of(index.k + step, positions, keys)
        return index

    def seeds(self, min_period: int) -> Iterator[tuple[int, int]]:
        """Return sorted (position, lag) pairs for k-grams that next occur `min_period` to k words later."""
        lags = np.diff(self.places)
        seed_idx = np.flatnonzero(
            (np.diff(self.names) == 0) & (lags >= min_period) & (lags <= self.k)
        )
        seed_idx = seed_idx[np.argsort(self.places[seed_idx])]
        return zip(self.places[seed_idx].tolist(), lags[seed_idx].tolist(), strict=True)


def _extend_match(codes: np.ndarray, pos: int, lag: int, end: int) -> int:
    """Return the first position from `pos` whose word does not recur `lag` words later, before `end`."""
    stride = 32
    while pos < end - lag:
        stop = min(pos + stride, end - lag)
        mismatches = codes[pos:stop] != codes[pos + lag : stop + lag]
        if mismatches.any():
            return pos + int(mismatches.argmax())
        pos, stride = stop, 2 * stride
    return pos


def _detect_runs(words: Words, thresholds: RunThresholds) -> list[list[Run]]:
    """Return each text's runs as (start, length, period), sorted by start and then period."""
    (codes, dictionary), doc_idx = words.encoded(), words.owners
    doc_ends = words.offsets[doc_idx + 1]
    runs = [[] for _ in words.counts]
    index = _GramIndex.of(1, np.arange(len(codes)), doc_idx * len(dictionary) + codes)
    min_period = 1
    while len(index.places):
        index = index.lengthened(thresholds.least_overlap(min_period), doc_ends)
        match_ends = {}
        for pos, lag in index.seeds(min_period):
            # The first seed of a match marks its start; skip later seeds inside the same match.
            if pos >= match_ends.get(lag, 0):
                match_ends[lag] = _extend_match(
                    codes, pos + index.k, lag, int(doc_ends[pos])
                )
                if match_ends[lag] - pos >= thresholds.overlap(lag):
                    start = pos - int(words.offsets[doc_idx[pos]])
                    runs[doc_idx[pos]].append((start, match_ends[lag] - pos + lag, lag))
        min_period = index.k + 1
    return [sorted(doc_runs, key=lambda run: (run[0], run[2])) for doc_runs in runs]


def find_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds(), text_col: str = "text"
) -> DataFrame:
    """Detect periodic runs and add `n_words`, `runs`, `n_dropped` and `collapsed` text columns.

    Words are split on ASCII whitespace and compared without normalization. A run is a maximal span
    of words that meets `thresholds`, described by its 0-based `start`, `length` and smallest
    `period`. Runs may overlap or nest, and are sorted by start and then period. Collapsing removes
    every word after a run's first period and preserves the rest of the text, including whitespace.

    No shuffle is required. Each row is processed independently and in full, even if it is a
    duplicate or has no id. A text of n words takes O(n log^2 n) time in the worst case and must fit
    in a worker's memory. Null texts are treated as empty and have no runs. Existing columns with the
    output names are overwritten, other columns pass through, and empty input produces empty output.
    """

    def process_batch(texts: pa.Array) -> list:
        words = Words.of(texts)
        runs = _detect_runs(words, thresholds)
        dropped_spans = [
            merge_spans((start + period, start + n) for start, n, period in doc_runs)
            for doc_runs in runs
        ]
        return [
            words.counts,
            runs,
            [sum(end - start for start, end in spans) for spans in dropped_spans],
            [
                words.without(doc_idx, spans)
                for doc_idx, spans in enumerate(dropped_spans)
            ],
        ]

    output_schema = (
        f"n_words bigint, runs {RUNS_TYPE}, n_dropped bigint, collapsed string"
    )
    return with_computed_columns(docs, [text_col], process_batch, output_schema)
