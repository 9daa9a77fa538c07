"""Vectorised word and byte hashing over Arrow text columns.

An Arrow text column is one UTF-8 buffer with offsets, so a whole batch of
documents is hashed at once in numpy.  Batches are cut to a byte budget
first, which bounds a task's memory whatever the documents' lengths (one
document longer than the budget is handled alone).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(256, dtype=np.uint64), 7)


def slices(batches, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows of about ``max_bytes`` of text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0)
                          .to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its n + 1 offsets; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def powers(n: int) -> np.ndarray:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] <= n:
        size = max(n + 1, SLICE_BYTES * 2)
        grown = np.empty((2, size), np.uint64)
        grown[:, 0] = 1
        grown[0, 1:], grown[1, 1:] = _BASE, _INVERSE
        _powers = np.cumprod(grown, axis=1, dtype=np.uint64)
    return _powers


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums of the polynomial hash: n + 1 values for n bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(len(data))[0, :len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span [start, end), equal for equal spans anywhere."""
    return (prefix[ends] - prefix[starts]) * powers(len(prefix))[1, starts]


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple:
    """Start, end and row of every maximal run of word bytes; runs never cross rows.

    ``is_word`` is a table of 256 booleans.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    begins, stops = inside[1:] & ~inside[:-1], ~inside[1:] & inside[:-1]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    crossing = edges[inside[edges] & inside[edges + 1]]
    begins[crossing] = stops[crossing] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
SPACED_WORDS = word_table(b" \t\n\v\f\r")


def shingle_hashes(hashes: np.ndarray, rows: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``words`` consecutive words and their rows.

    A row with fewer words gives one shingle, its whole word sequence.
    """
    total = np.zeros(len(hashes), np.uint64)
    short = np.bincount(rows, minlength=1)[rows] < words if len(rows) else np.zeros(0, bool)
    for k in range(words):
        ahead = np.zeros(len(hashes), np.uint64)
        n = max(0, len(hashes) - k)
        same = rows[k:] == rows[:n]
        ahead[:n][same] = mix(hashes[k:][same], k)
        total += ahead
    first = np.ones(len(rows), bool)
    first[1:] = rows[1:] != rows[:-1]
    last = np.zeros(len(rows), bool)
    if len(rows) >= words:
        last[:len(rows) - words + 1] = rows[words - 1:] == rows[:len(rows) - words + 1]
    keep = last | (first & short)
    return mix(total[keep], 11), rows[keep]
