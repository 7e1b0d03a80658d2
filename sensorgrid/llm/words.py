"""Tokenize batches of texts into flat NumPy arrays and hash word n-grams."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

Span = tuple[int, int]

# Lookup tables that flag which UTF-8 byte values are part of a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
NOT_PUNCTUATION = bytes(bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256))

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their n + 1 boundary offsets."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def strings_from_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 data and boundary offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash of the n-gram starting at each position."""
    count = max(len(word_hashes) - n + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(n):
        ngrams += word_hashes[offset : offset + count]
        ngrams *= _MULTIPLIER
    return ngrams


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    For text `i`, `text_offsets[i:i + 2]` is its byte range in `data` and `offsets[i:i + 2]` is its
    range of word indices.
    """

    data: bytes
    text_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Tokenize non-null texts into maximal runs of word bytes."""
        data, text_offsets = to_utf8_buffer(texts)
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            text_offsets,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def encoded(self, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words as (indices, vocabulary). `lower` affects only ASCII."""
        word_data = np.frombuffer(self.data.lower() if lower else self.data, np.uint8)[
            self.in_word
        ]
        dict_array = strings_from_buffer(
            word_data, sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return dict_array.indices.to_numpy(), dict_array.dictionary

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        indices, vocabulary = self.encoded(lower)
        return hash_strings(vocabulary)[indices]

    def without(self, text_index: int, spans: Iterable[Span]) -> str:
        """Return one text with sorted, disjoint word spans removed, keeping the surrounding text."""
        first_word = self.offsets[text_index]
        position = self.text_offsets[text_index]
        chunks = []
        for start, end in spans:
            chunks.append(self.data[position : self.starts[first_word + start]])
            position = self.ends[first_word + end - 1]
        return b"".join(
            [*chunks, self.data[position : self.text_offsets[text_index + 1]]]
        ).decode()
