"""Utilities for array-encoded text and flattened ragged arrays."""

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(
    texts: pa.Array, max_bytes: int = 1 << 20, bytes_per_row: int = 16
) -> Iterator[slice]:
    """Split rows into slices small enough for their working arrays to fit in the CPU cache."""
    return chunk_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + bytes_per_row, max_bytes
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def make_hash_multipliers(count: int, dtype: type) -> np.ndarray:
    """Generate odd hash multipliers that are deterministic across machines."""
    return (
        splitmix64_finalize(
            np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        ).astype(dtype)
        | 1
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def _build_normalization_table(keep_digits: bool) -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    is_word_char = (
        np.char.isalnum(characters) if keep_digits else np.char.isalpha(characters)
    )
    table = np.where(is_word_char, code_points, SPACE).astype(np.uint32)
    for code_point in np.flatnonzero(is_word_char & np.char.isupper(characters)):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table


def normalize_texts(
    texts: list[str], keep_digits: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat code point array of lowercased words, each followed by one space, and the text boundary offsets.

    A word is a run of letters, or of letters and digits if `keep_digits` is set. A text with no words has length 0.
    """
    code_points = _build_normalization_table(keep_digits).take(
        to_code_points(" ".join([*texts, ""]))
    )
    keep_mask = code_points != SPACE
    keep_mask[1:] |= code_points[:-1] != SPACE
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return code_points[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )
