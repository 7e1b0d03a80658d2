"""Match a weighted lexicon of abusive terms against normalized text using Aho-Corasick."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, product

import ahocorasick
import numpy as np
import pyarrow as pa

from sensorgrid.llm.folding import SIGNS, TextNormalizer, replace_chars

STEM_WILDCARD = "*"

# Added to each text's word count so that a single term cannot dominate the score of a short text.
_PADDING_WORDS = 100
# The automaton treats these as equivalent, so each candidate match is verified against the text.
_CONFUSABLE_CHARS = SIGNS | {"1": "i", "l": "i"}


@dataclass(frozen=True)
class Lexicon:
    """Terms and their `weights`, in log-odds per occurrence per 100 words.

    A term is a word or phrase, matched as a prefix if it ends with `STEM_WILDCARD`. Matches inside
    any of the `exceptions` are ignored. `bias` is the log-odds of a text with no matches.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0


# Common English abusive terms, with exceptions for harmless phrases that contain abusive words.
ENGLISH_LEXICON = Lexicon(
    weights={
        "bastard*": 4.0,
        "cretin*": 4.0,
        "go to hell": 5.0,
        "idiot*": 4.0,
        "imbecil*": 4.0,
        "kill yourself": 8.0,
        "moron*": 4.0,
        "scum*": 4.0,
        "shut up": 2.0,
        "stupid*": 3.0,
    },
    exceptions=(
        "bastard file",
        "clown fish",
        "idiot proof",
        "keep it simple stupid",
        "pond scum",
        "soap scum",
        "trash bag",
        "trash can",
    ),
)


def term_densities(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return occurrences per 100 words, smoothed by `_PADDING_WORDS`."""
    return 100 * counts / (n_words + _PADDING_WORDS)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _is_word_boundary(text: str, pos: int, step: int) -> bool:
    """Return whether only `SIGNS` lie between `pos` and the next space in direction `step`."""
    while text[pos] in SIGNS:
        pos += step
    return text[pos] == " "


class LexiconMatcher:
    """Matches all terms and exceptions of a lexicon with a single automaton.

    The digit 1 matches any i or l in a term. A leetspeak symbol such as @ is read as its letter
    inside a word, and as either that letter or punctuation at a word boundary.
    """

    def __init__(self, lexicon: Lexicon, normalizer: TextNormalizer) -> None:
        self._folder = normalizer
        self._bias = lexicon.bias
        self._weights = list(lexicon.weights.values())
        self._automaton = ahocorasick.Automaton()
        entries = [
            *enumerate(lexicon.weights),
            *((None, phrase) for phrase in lexicon.exceptions),
        ]
        boundary_chars = [" ", *SIGNS.values()]
        for (term_id, term), normalized in zip(
            entries, normalizer.fold([term for _, term in entries])
        ):
            term_text = normalized.strip()
            is_stem = term.endswith(STEM_WILDCARD)
            for prefix, suffix in product(
                boundary_chars if term_text else [], [""] if is_stem else boundary_chars
            ):
                pattern = prefix + replace_chars(term_text, _CONFUSABLE_CHARS) + suffix
                existing = self._automaton.get(pattern, ())
                self._automaton.add_word(
                    pattern, (*existing, (term_id, term_text, is_stem))
                )
        self._automaton.make_automaton()

    def count(self, texts: pa.Array) -> tuple[np.ndarray, list[Counter[int]]]:
        """Return each text's word count and its match counts keyed by lexicon term index."""
        normalized = self._folder.fold(texts, keep_signs=True)
        return np.array([text.count(" ") - 1 for text in normalized]), list(
            map(self._hits, normalized)
        )

    def _occurrences(self, text: str) -> Iterator[tuple[int, int, int | None]]:
        """Yield (start, end, term index) for each match. The index is None for exception phrases."""
        candidates = (
            self._automaton.iter(replace_chars(text, _CONFUSABLE_CHARS))
            if len(self._automaton)
            else ()
        )
        for last_pos, entries in candidates:
            for term_id, term_text, is_stem in entries:
                start = last_pos + is_stem - len(term_text)
                end = last_pos + is_stem
                if _is_word_boundary(text, start - 1, -1) and (
                    is_stem or _is_word_boundary(text, end, 1)
                ):
                    char_pairs = zip(
                        replace_chars(text[start:end], SIGNS), term_text, strict=True
                    )
                    if all(a == b or (a == "1" and b in "il") for a, b in char_pairs):
                        yield start, end, term_id

    def _hits(self, text: str) -> Counter[int]:
        matches = list(self._occurrences(text))
        exception_spans = sorted(
            (start, end) for start, end, term_id in matches if term_id is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        return Counter(
            term_id
            for start, end, term_id in matches
            if end > max_ends[bisect_right(starts, start)]
        )

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, list[int]]:
        """Return each text's toxicity probability and total match count."""
        n_words, match_counts = self.count(texts)
        weighted_counts = [
            sum(self._weights[term_id] * n for term_id, n in row.items())
            for row in match_counts
        ]
        log_odds = self._bias + term_densities(np.array(weighted_counts), n_words)
        return sigmoid(log_odds), [row.total() for row in match_counts]
