"""Encode full texts as token IDs using a Hugging Face tokenizer or a SentencePiece model."""

import json
import os
import string
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sensorgrid.llm.words import (
    hash_strings,
    to_utf8_buffer,
    sizes_to_offsets,
    concat_ranges,
    strings_from_buffer,
)
from sensorgrid.runtime import broadcast_object

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Size limit for cached text. Its token IDs and index use about twice as much memory on top.
_REMEMBERED_BYTES = 32 * 2**20
_CHUNKS_PER_CALL = 2000

# The symbol SentencePiece uses to represent a space.
_SENTENCEPIECE_SPACE = "\u2581"

_OTHER, _SPACE, _BREAK, _LETTER, _PUNCTUATION, _VISIBLE = range(6)


def _build_byte_class_table() -> bytes:
    table = bytearray([_OTHER] * 0x21 + [_VISIBLE] * (256 - 0x21))
    bytes_by_class = {
        _SPACE: b" ",
        _BREAK: b"\t\n\r",
        _LETTER: string.ascii_letters.encode(),
        _PUNCTUATION: string.punctuation.encode(),
        # UTF-8 lead bytes of all non-ASCII whitespace characters.
        _OTHER: b"\xc2\xe1\xe2\xe3",
    }
    for byte_class, class_bytes in bytes_by_class.items():
        for byte in class_bytes:
            table[byte] = byte_class
    return bytes(table)


_BYTE_CLASS_TABLE = _build_byte_class_table()


def _chunk_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer splits regardless of the wider context.

    Splits occur before the last whitespace character of a run, after that character unless it is a
    space (which attaches to the next word), and between a letter and following punctuation.
    """
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    next_classes = np.append(byte_classes, np.uint8(_OTHER))
    next_classes[text_offsets] = _OTHER
    next_classes = next_classes[1:]
    is_next_visible = next_classes >= _LETTER
    is_last_break = (byte_classes == _BREAK) & is_next_visible
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1] = is_last_break | ((byte_classes == _SPACE) & is_next_visible)
    is_boundary[1:] |= is_last_break | (
        (byte_classes == _LETTER) & (next_classes == _PUNCTUATION)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder(ABC):
    """Encodes texts in chunks split at token boundaries, without adding special tokens.

    Each distinct chunk is encoded once and stored in a size-bounded cache.
    """

    def __init__(self) -> None:
        self._forget()

    @property
    @abstractmethod
    def spellings(self) -> pa.Array:
        """The byte representation of each token, indexed by token ID."""

    @abstractmethod
    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return chunk start offsets in the concatenated texts, plus the final end offset."""

    @abstractmethod
    def _encode_chunks(self, chunks: list[str]) -> tuple[list[int], np.ndarray]:
        """Return the concatenated token IDs and the token count of each chunk."""

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        _, sizes, offsets = self._look_up(texts)
        return np.diff(sizes_to_offsets(sizes)[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets, including the final end offset."""
        starts, sizes, offsets = self._look_up(texts)
        return self._ids[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)[offsets]

    def _forget(self) -> None:
        """Reset the cache to just the empty chunk. `_numbers` holds chunk indices in hash order."""
        self._chunks = pa.array([""], pa.large_string())
        self._hashes, self._numbers = hash_strings(self._chunks), np.zeros(1, np.int32)
        self._ids, self._id_offsets = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's cache offset and token count, and each text's first chunk index."""
        if self._chunks.nbytes > _REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = to_utf8_buffer(texts)
        boundaries = self._cuts(data, text_offsets)
        dict_array = strings_from_buffer(data, boundaries).dictionary_encode()
        chunks = dict_array.dictionary
        hashes = hash_strings(dict_array.dictionary)
        cache_indices = self._numbers.take(
            np.searchsorted(self._hashes, hashes), mode="clip"
        )
        misses = np.flatnonzero(pc.not_equal(self._chunks.take(cache_indices), chunks))
        misses = misses[np.argsort(hashes[misses])]
        cache_indices[misses] = self._remember(chunks.take(misses), hashes[misses])
        starts = self._id_offsets[cache_indices]
        codes = dict_array.indices.to_numpy()
        sizes = self._id_offsets[cache_indices + 1] - starts
        return starts[codes], sizes[codes], np.searchsorted(boundaries, text_offsets)

    def _remember(self, chunks: pa.Array, sorted_hashes: np.ndarray) -> np.ndarray:
        """Encode and cache new chunks, returning their cache indices."""
        ids, id_offsets = [self._ids], [self._id_offsets]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = (
                chunks.slice(start, _CHUNKS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            batch_ids, sizes = self._encode_chunks(batch)
            ids.append(np.array(batch_ids, np.uint32))
            id_offsets.append(id_offsets[-1][-1] + np.cumsum(sizes))
        cache_indices = len(self._chunks) + np.arange(len(chunks))
        insert_positions = np.searchsorted(self._hashes, sorted_hashes)
        self._ids, self._id_offsets = np.concatenate(ids), np.concatenate(id_offsets)
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._hashes = np.insert(self._hashes, insert_positions, sorted_hashes)
        self._numbers = np.insert(self._numbers, insert_positions, cache_indices)
        return cache_indices


class TextEncoder(ChunkEncoder):
    """Encoder backed by the Hugging Face `tokenizers` library.

    Plain byte-level tokenizers never merge across words, so their input is chunked by word. Other
    tokenizers receive full texts. As in the library, a special token's string is encoded as that
    token unless `specials_as_text` is set.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False) -> None:
        super().__init__()
        self._definition = tokenizer_json
        self._specials_as_text = specials_as_text
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._by_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
        )
        added_tokens = config.get("added_tokens", [])
        self._matched = [
            t["content"]
            for t in added_tokens
            if not (specials_as_text and t["special"])
        ]

    @cached_property
    def spellings(self) -> pa.Array:
        """The byte representation of each token ID. Only valid for byte-level tokenizers.

        Their vocabularies store visible bytes as is and map the rest to code points from 256 up.
        """
        escaped_bytes = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        byte_decoder = dict(enumerate(escaped_bytes, 256))
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        token_bytes = [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]
        return pa.array(token_bytes, pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        if not self._by_words:
            return np.unique(text_offsets)
        boundaries = _chunk_offsets(data, text_offsets)
        texts = strings_from_buffer(data, text_offsets)
        # Added tokens are matched before pre-tokenization, so texts containing one are not split.
        for token in (token for token in self._matched if token.encode() in data):
            has_token = np.append(pc.match_substring(texts, token), False)
            text_indices = np.searchsorted(text_offsets, boundaries, "right") - 1
            boundaries = boundaries[
                ~has_token[text_indices] | (boundaries == text_offsets[text_indices])
            ]
        return boundaries

    def _encode_chunks(self, chunks: list[str]) -> tuple[list[int], np.ndarray]:
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int32), minlength=len(chunks)
        )


class SentencePieceEncoder(ChunkEncoder):
    """Encoder backed by SentencePiece. Texts must already include the model's dummy prefix space.

    Each chunk is a word with its leading spaces. Texts are not split if any vocabulary piece has a
    space after a non-space character.
    """

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self._model = model

    @cached_property
    def spellings(self) -> pa.Array:
        """The byte representation of each token ID. Byte pieces such as <0x0A> map to that byte."""

        def id_to_bytes(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes([int(piece[1:-1], 16)])
            return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()

        return pa.array(
            map(id_to_bytes, range(self._processor.vocab_size())), pa.large_binary()
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _by_words(self) -> bool:
        return not any(
            b" " in piece.lstrip(b" ") for piece in self.spellings.to_pylist()
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_space = np.frombuffer(data, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
            # Keep a trailing space with its word; alone, it would reach the model as an empty string.
            is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: list[str]) -> tuple[list[int], np.ndarray]:
        ids_per_chunk = self._processor.encode(
            [chunk[1:] for chunk in chunks], num_threads=1
        )
        return list(chain.from_iterable(ids_per_chunk)), np.fromiter(
            map(len, ids_per_chunk), np.int64
        )


def resolve_tokenizer_path(path: str | None, default: str) -> Path:
    """Return `path` on the submitting machine, falling back to `default` under TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default))


def broadcast_encoder(
    spark: SparkSession,
    tokenizer_path: str | None = None,
    specials_as_text: bool = False,
) -> Broadcast:
    """Load the file given by `resolve_tokenizer_path` and broadcast it as an encoder.

    The broadcast size depends only on the tokenizer's vocabulary.
    """
    tokenizer_json = resolve_tokenizer_path(
        tokenizer_path, DEFAULT_TOKENIZER
    ).read_text("utf-8")
    return broadcast_object(spark, TextEncoder(tokenizer_json, specials_as_text))
