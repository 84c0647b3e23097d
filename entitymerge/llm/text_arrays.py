"""Whole columns of text as flat byte arrays, and hashes of their words.

An Arrow string column is already one buffer of UTF-8 bytes plus offsets, so
numpy can work on many texts at once without building Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its ``len + 1`` offsets into them; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)), at


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive runs of texts: first row, end row, their bytes, their offsets from 0."""
    data, at = utf8(column)
    row, rows = 0, len(column)
    while row < rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, side="right")) - 1)
        end = min(end, rows)
        yield row, end, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Bytes that belong to words (ASCII letters, digits, everything outside ASCII), folded to lower case; 0 elsewhere.
WORD_BYTE = np.zeros(256, np.uint8)
for _b in range(256):
    if _b >= 128 or chr(_b).isalnum():
        WORD_BYTE[_b] = _b + 32 if 65 <= _b <= 90 else _b

_powers: list[np.ndarray] = []


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        inverse = pow(int(_ODD), -1, 1 << 64)
        tables = []
        for base in (int(_ODD), inverse):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 4 * BLOCK_BYTES:
            return tables[0], tables[1]
        _powers[:] = tables
    return _powers[0], _powers[1]


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a block of texts.

    Returns the words' 64-bit hashes, their first and end byte, and the
    ``texts + 1`` offsets of each text's words.  Equal words have equal
    hashes wherever they stand; upper-case ASCII counts as lower case.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(at), np.int64)
    folded = WORD_BYTE[data]
    inside = folded != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(folded * power[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    return hashes, start, end, np.searchsorted(start, at)


def shingle_hashes(words: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``width`` words; a shorter text has one shingle of all its words.

    Returns the hashes text by text and their ``texts + 1`` offsets.
    """
    counts = np.diff(at)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_at = np.concatenate([[0], np.cumsum(n)])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        total = total * _ODD + padded[k : k + len(words)]
    keep = np.repeat(at[:-1] - out_at[:-1], n) + np.arange(out_at[-1])
    hashes = total[keep]
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.uint64(counts[text])
        with np.errstate(over="ignore"):
            for word in words[at[text] : at[text + 1]]:
                value = value * _ODD + word
        hashes[out_at[text]] = value
    return mix(hashes), out_at
