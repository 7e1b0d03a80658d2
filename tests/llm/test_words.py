"""Test word splitting, batch slicing and text encoding against reference libraries."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorgrid.llm import steps, tokenization
from sensorgrid.llm.words import Words, ngram_hashes
from tests.llm.corpora import lower_ascii, split_words

FRAGMENTS = [*"aZ9 .,'\n\r\t\x0b\x1c\x00é \u0085 　 中😀", "'s", "'ll", "<|endoftext|>"]
TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
TEXTS = st.lists(TEXT, min_size=1, max_size=5)


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_reference_regex(texts):
    words = Words.of(pa.array(["skipped row", *texts]).slice(1))
    codes, vocabulary = words.encoded(lower=True)
    actual = [
        vocabulary.take(row_codes).to_pylist()
        for row_codes in np.split(codes, words.offsets[1:-1])
    ]
    assert actual == [split_words(lower_ascii(text)) for text in texts]


def test_removing_words_preserves_surrounding_text():
    words = Words.of(pa.array(["x", " a  b\nc d e."]))
    assert words.without(1, [(0, 1), (2, 4)]) == "   b\n e."


def test_ngram_hashes_respect_word_order_and_input_length():
    hashes = Words.of(pa.array(["a b a b"])).hashes()
    first, second, third = ngram_hashes(hashes, 2)
    assert first == third != second and len(ngram_hashes(hashes, 5)) == 0


def test_slicing_splits_on_byte_threshold_and_preserves_all_rows(monkeypatch):
    monkeypatch.setattr(steps, "SLICE_BYTES", 10)
    texts = ["abcd", None, "abcd", "x" * 50, "", "abc"]
    slices = [
        batch.column(0).to_pylist()
        for batch in steps.slice_by_bytes([pa.record_batch({"t": texts})])
    ]
    assert slices == [texts[:4], texts[4:]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_cached_word_encoding_matches_full_text_encoding(
    name, specials_as_text, monkeypatch
):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 2000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = tokenization.TextEncoder(tokenizer_json, specials_as_text)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = specials_as_text

    @given(TEXTS)
    @example(["\n\n", "a", "b  ", "c"])
    @settings(max_examples=300, deadline=None)
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected
        assert encoder.lengths(pa.array(texts)).tolist() == list(map(len, expected))

    assert_matches_reference()
