"""Normalize obfuscated text to lowercase words separated by single spaces."""

import unicodedata
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from sensorgrid.llm.words import sizes_to_offsets

# Lowercase Cyrillic, Greek and other letters that are confusable with Latin ones.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβь",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "м",
    "n": "пη",
    "o": "оοø",
    "p": "рρ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Leetspeak digits and symbols. "1" is left unmapped because it could mean either "i" or "l".
SUBSTITUTIONS = {"a": "4", "b": "8", "e": "3", "g": "9", "o": "0", "s": "5", "t": "7"}
SIGNS = {"@": "a", "$": "s"}

_BLANK, _DROPPED = ord(" "), 0
# All foldable characters are in the first two Unicode planes.
_FOLDING_TABLE_SIZE = 0x20000


def _build_folding_table() -> np.ndarray:
    confusables = {
        variant: letter
        for table in (HOMOGLYPHS, SUBSTITUTIONS)
        for letter, variants in table.items()
        for variant in variants
    }

    def fold_char(char: str) -> int:
        if unicodedata.category(char) in ("Mn", "Cf"):
            return _DROPPED
        normalized = unicodedata.normalize("NFKC", char).lower()
        normalized = normalized if len(normalized) == 1 else char
        normalized = confusables.get(char) or confusables.get(normalized, normalized)
        return (
            ord(normalized)
            if normalized in SIGNS or unicodedata.category(normalized)[0] in "LNM"
            else _BLANK
        )

    return np.array(
        [fold_char(chr(codepoint)) for codepoint in range(_FOLDING_TABLE_SIZE)],
        np.uint32,
    )


def replace_chars(text: str, replacements: Mapping[str, str]) -> str:
    """Replace a small set of characters; much faster than `str.translate` on non-ASCII text."""
    for old, new in replacements.items():
        text = text.replace(old, new)
    return text


class TextNormalizer:
    """Folds case, width, homoglyphs and leetspeak, and strips invisible and combining characters.

    Accented letters are preserved because in many languages only the accent distinguishes two
    words.
    """

    def __init__(self) -> None:
        self._table = _build_folding_table()

    def fold(self, texts: pa.Array | list[str], keep_signs: bool = False) -> list[str]:
        """Normalize each text, with a single space before, between and after its words.

        Symbols in `SIGNS` are also mapped to letters unless `keep_signs` is true.
        """
        texts = texts.to_pylist() if isinstance(texts, pa.Array) else texts
        texts = [unicodedata.normalize("NFC", text) for text in texts]
        codepoints = np.frombuffer(
            "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
        )
        offsets = sizes_to_offsets([len(text) + 2 for text in texts])
        codepoints = np.where(
            codepoints < _FOLDING_TABLE_SIZE,
            self._table.take(codepoints, mode="clip"),
            codepoints,
        )
        drop_indices = np.flatnonzero(codepoints == _DROPPED)
        codepoints, offsets = np.delete(
            codepoints, drop_indices
        ), offsets - np.searchsorted(drop_indices, offsets)
        is_extra_space = np.append(
            False, (codepoints[1:] == _BLANK) & (codepoints[:-1] == _BLANK)
        )
        is_extra_space[offsets[:-1]] = False
        drop_indices = np.flatnonzero(is_extra_space)
        folded = np.delete(codepoints, drop_indices).tobytes().decode("utf-32-le")
        folded = folded if keep_signs else replace_chars(folded, SIGNS)
        offsets = (offsets - np.searchsorted(drop_indices, offsets)).tolist()
        return [folded[start:end] for start, end in zip(offsets, offsets[1:])]
