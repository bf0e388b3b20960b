"""Vectorised access to the UTF-8 bytes of Arrow text columns, and word hashing on them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_GOLDEN, _M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LONG_WORD = 1 << 10
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows with at most ``limit`` bytes, or one longer row: the first row's number,
    the bytes and the rows' offsets in them (one more than rows). Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(values):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        last = min(last, len(values))
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of a splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of pieces of ``data``, taken eight bytes at a time; every step scrambles all bits.
    Pieces beyond ``LONG_WORD`` bytes are hashed one by one."""
    left = ends - starts
    hashes = mix(left.astype(np.uint64) * _GOLDEN)
    eights = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    rows = np.flatnonzero(left <= LONG_WORD)
    at = 0
    while len(rows):
        block = eights[starts[rows] + at].view("<u8").ravel()
        spare = np.maximum(8 - (left[rows] - at), 0).astype(np.uint64) * np.uint64(8)
        hashes[rows] = mix((hashes[rows] ^ (block << spare)) * _M1 + _GOLDEN)
        at += 8
        rows = rows[left[rows] > at]
    for i in np.flatnonzero(left > LONG_WORD):
        hashes[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return hashes


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words (runs without ASCII white space, A-Z lower-cased) in order,
    and the number of words before each row, one more than rows."""
    inside = ~BLANK[data]
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    before[heads] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    tails = heads[heads > 0] - 1
    after[tails] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return _byte_hashes(_LOWER[data], starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Per row the sorted distinct 64-bit hashes of its runs of ``size`` words; a row with
    fewer words, but not none, has one for the whole sequence."""
    words, before = word_hashes(data, offsets)
    count = max(0, len(words) - size + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(size):
        runs = mix(runs + _GOLDEN) + words[i : i + count]
    runs = mix(runs)
    found = []
    for a, b in zip(before[:-1], before[1:]):
        if b - a >= size:
            found.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            whole = np.full(1, np.uint64(b - a))
            for word in words[a:b]:
                whole = mix(whole + _GOLDEN) + word
            found.append(mix(whole ^ _M1))
        else:
            found.append(runs[:0])
    return found
