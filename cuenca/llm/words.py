"""Vectorised word splitting and hashing of Arrow text columns.

A word is a run of bytes that a 256-entry table maps to non-zero values. All bytes
of non-ASCII characters are word bytes, so the tables below describe classes of
characters exactly while the work stays on whole buffers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at once: temporary arrays take about 60 times as much memory.
SLICE_BYTES = 750_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def _table(is_separator) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[[b for b in range(128) if is_separator(table[b])]] = 0
    return table


# Letters and digits: every other ASCII character separates.
LETTERS_AND_DIGITS = _table(lambda b: not (48 <= b <= 57 or 97 <= b <= 122))
# Everything but ASCII white space.
UNSPACED = _table(lambda b: b == 32 or 9 <= b <= 13)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a text column of about ``limit`` bytes; a longer text is a part of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = _offsets(column)
    start = 0
    while start < len(column):
        stop = max(int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1, start + 1)
        yield column.slice(start, stop - start)
        start = stop
    release_memory()


def release_memory() -> None:
    """Give memory that Arrow keeps for reuse back to the system.

    A Python worker outlives its task, and what it keeps is missing for Spark and other workers.
    """
    pa.default_memory_pool().release_unused()


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return np.zeros(1, np.int64)
    return np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def hash_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word in order, and the number of words of each text (null: 0)."""
    offsets = _offsets(texts)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    folded = table[raw]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[-1]]
    begins[edges] = inside[edges]
    counted = np.concatenate([[0], np.cumsum(begins)])
    per_text = counted[offsets[1:]] - counted[offsets[:-1]]
    if counted[-1] == 0:
        return np.zeros(0, np.uint64), per_text
    starts = np.flatnonzero(begins[inside])
    letters = folded[inside]
    lengths = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _MULTIPLIER))
    hashes = np.add.reduceat(_BYTE_VALUES[letters] * powers[place], starts)
    return mix(hashes), per_text


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def hash_word_list(text: str | None, table: np.ndarray) -> np.ndarray:
    """Word hashes of one text."""
    return hash_words(pa.array([text], pa.string()), table)[0]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start .. start + length - 1`` of every run, one run after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
