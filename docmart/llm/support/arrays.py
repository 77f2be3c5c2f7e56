"""NumPy helpers for hashing and for ragged arrays, represented as flat values plus row offsets (``bounds``)."""

from __future__ import annotations

import numpy as np
import pandas as pd


def combine(*columns: np.ndarray) -> np.ndarray:
    """Hash integer ``columns`` into one 64-bit value per row using the SplitMix64 finaliser."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += (
            column.view(np.uint64) if column.itemsize == 8 else column.astype(np.uint64)
        )
        hashes ^= hashes >> np.uint64(30)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(27)
        hashes *= np.uint64(0x94D049BB133111EB)
        hashes ^= hashes >> np.uint64(31)
    return hashes


def sliding_window_columns(values: np.ndarray, length: int) -> list[np.ndarray]:
    """Return all sliding windows of ``length`` values, as one array per offset within the window."""
    num_windows = max(len(values) - length + 1, 0)
    return [values[offset : offset + num_windows] for offset in range(length)]


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the start index of every window of ``length`` values that fits within a single row."""
    return ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    sums[nonempty_rows] = np.add.reduceat(
        values, bounds[nonempty_rows], dtype=sums.dtype
    )
    return sums


def pad_rows(
    values: np.ndarray, bounds: np.ndarray, before: int, after: int
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad both ends of every row and return the new values and bounds."""
    sizes = np.diff(bounds)
    padded_bounds = sizes_to_bounds(sizes + before + after)
    padded_values = np.zeros(padded_bounds[-1], values.dtype)
    padded_values[ranges(padded_bounds[:-1] + before, sizes)] = values
    return padded_values, padded_bounds


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ``size`` positions, true for those covered by any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index into them."""
    codes, distinct = pd.factorize(values)
    return distinct, codes


def is_repeated(values: np.ndarray) -> np.ndarray:
    codes = factorize(values)[1]
    return (np.bincount(codes) > 1)[codes]


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each hash's bucket id, splitting the hash space into ``num_buckets`` equal ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.int64
    )
