"""Vectorized pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from docmart.llm.support.words import (
    is_utf8_char_start,
    to_code_points,
    flatten_bytes,
    from_bytes,
)

# The GPT-2 split pattern. ``pre_tokenize`` computes its match boundaries for a whole batch at once.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded matches of ``PATTERN`` across all texts, and the per-text bounds."""
    code_points, bounds = to_code_points(texts)
    char_classes = _build_character_classes()[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[bounds] = True

    # A match is a run of one character class. The last character of a whitespace run is split off if more text
    # follows, and becomes part of the next token if it is a space.
    is_last_whitespace = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_token_start = is_text_boundary.copy()
    is_token_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_token_start[:-2] |= is_last_whitespace

    apostrophes = np.flatnonzero(is_token_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        candidates = apostrophes
        for offset, char in enumerate(suffix, 1):
            candidates = candidates[~is_text_boundary[candidates + offset]]
            candidates = candidates[code_points[candidates + offset] == ord(char)]
        is_token_start[candidates + 1], is_token_start[candidates + 1 + len(suffix)] = (
            False,
            True,
        )

    data, byte_bounds = flatten_bytes(texts)
    is_token_start_byte = np.append(is_utf8_char_start(data), True)
    is_token_start_byte[is_token_start_byte.copy()] = is_token_start
    token_bounds = np.flatnonzero(is_token_start_byte)
    return from_bytes(data, token_bounds).dictionary_encode(), np.searchsorted(
        token_bounds, byte_bounds
    )


@cache
def _build_character_classes() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
