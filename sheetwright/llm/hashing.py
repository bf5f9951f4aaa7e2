"""Vectorised 64-bit hashes of words and word runs, straight from Arrow string buffers.

A chunk of documents is one byte buffer with row offsets. Prefix sums of a polynomial hash give
the hash of any byte range in constant time, so words, shingles and fixed-length windows are
hashed without a Python loop over them. Arithmetic wraps modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z hash as a-z
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` for i below at least ``n``, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``chunk_bytes``.

    Yields the first row, the bytes of the run and its row offsets; a null is an empty row.
    """
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial hash; entry i covers the first i bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * powers(_BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range ``[start, end)``; equal bytes have equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def cut_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as strings."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    held = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(held)).cast(pa.string())


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space), and each row's word offsets."""
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(solid)
    before[1:] = solid[:-1]
    before[:1] = False
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.empty_like(solid)
    after[:-1] = solid[1:]
    after[-1:] = False
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each row's sorted set of hashed runs of ``width`` lower-cased (A-Z) words.

    A row with fewer words has its whole word sequence as one shingle; one without words, none.
    """
    for _, data, offsets in text_chunks(column):
        starts, ends, rows = word_ranges(data, offsets)
        words = range_hashes(prefix_sums(data, fold_case=True), starts, ends)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for i in range(width):
            runs = runs * np.uint64(_BASE) + words[i:len(runs) + i]
        runs = mix(runs + np.uint64(width))
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                whole = np.zeros(1, np.uint64)
                for h in words[a:b]:
                    whole = whole * np.uint64(_BASE) + h
                yield mix(whole + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
