"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from docmart.llm.support.arrays import (
    sizes_to_bounds,
    combine,
    bounds_to_row_indices,
    row_sums,
    sliding_window_columns,
    window_starts,
)
from docmart.llm.support.batches import make_list_array

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def make_byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE_BYTE_CLASS = make_byte_class(rb"[^\x20\x09-\x0D]")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        data_type, len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets delimiting each text."""
    data, bounds = flatten_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_bounds(row_sums(is_utf8_char_start(data), bounds))


def hash_words(words: pa.Array) -> np.ndarray:
    values = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class TokenizedBatch:
    """A batch of texts split into words, where a word is a maximal run of bytes in ``word_byte_class``.

    Words are indexed across the whole batch: text i holds words ``bounds[i]`` to ``bounds[i + 1]``, end exclusive.
    ``starts`` and ``ends`` are their byte offsets into ``data``, the concatenated bytes of all texts.
    """

    def __init__(self, texts: pa.Array, word_byte_class: bytes = NON_SPACE_BYTE_CLASS):
        self.data, self.text_bounds = flatten_bytes(texts)
        self.in_word = np.frombuffer(
            self.data.tobytes().translate(word_byte_class), bool
        )
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        return bounds_to_row_indices(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return from_bytes(
            self.data[self.in_word], sizes_to_bounds(self.ends - self.starts)
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words in the batch."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_words(self.vocabulary)[self.codes]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every n-gram of ``length`` words within a single text."""
        first_indices = window_starts(self.bounds, length)
        return (
            first_indices,
            combine(*sliding_window_columns(self.hashes, length))[first_indices],
        )

    def spans(
        self,
        first_indices: np.ndarray,
        last_indices: np.ndarray,
        **fields: pa.Array | np.ndarray,
    ) -> pa.Array:
        """Convert sorted word ranges to (start, end, *fields) spans per text, in code points, end exclusive."""
        continuation_offsets = np.flatnonzero(~is_utf8_char_start(self.data))
        byte_offsets = np.stack(
            [
                self.text_bounds[self.text_numbers[first_indices]],
                self.starts[first_indices],
                self.ends[last_indices],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return make_list_array(
            np.searchsorted(first_indices, self.bounds),
            start=start - text_start,
            end=end - text_start,
            **fields,
        )

    def cut(
        self, remove_mask: np.ndarray, spelling: pa.Array | None = None
    ) -> tuple[pa.Array, pa.Array]:
        """Remove each run of words flagged in ``remove_mask``, and return the remaining texts and the removed spans.

        Separators around a run are preserved. ``spelling`` provides the original texts, before ASCII lowercasing.
        """
        data = self.data if spelling is None else flatten_bytes(spelling)[0]
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = remove_mask[1:] & remove_mask[:-1]
        continues_run[self.bounds] = False
        first_indices = np.flatnonzero(remove_mask & ~continues_run[:-1])
        last_indices = np.flatnonzero(remove_mask & ~continues_run[1:])
        run_offsets = np.column_stack(
            [self.starts[first_indices], self.ends[last_indices]]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(run_offsets) + 1) % 2 == 0,
            np.diff(run_offsets, prepend=0, append=len(self.data)),
        )
        return from_bytes(
            data[keep_mask], sizes_to_bounds(row_sums(keep_mask, self.text_bounds))
        ), self.spans(first_indices, last_indices)
