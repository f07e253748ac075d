"""Flat byte views of Arrow text columns: words and word hashes without a Python loop.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; every other character, non-breaking blanks
included, belongs to a word.  All functions take the column as one byte array
plus the offsets of its texts, so their cost follows the bytes, not the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; bounds the work arrays (about 30 bytes per byte of text).
BLOCK_BYTES = 1 << 20

GAP = np.zeros(256, bool)
GAP[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20_011)
_BYTE_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_CODE_LOWER = _BYTE_CODE[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {int(b): np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1), modulo 2**64."""
    if len(_powers[int(base)]) < n:
        steps = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return _powers[int(base)][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes, so that any of them can pick a bucket."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts; null reads as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 2 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about most_bytes of text (or of numbers in lists) each; a longer one stands alone."""
    column = batch.column(text)
    if not len(column):
        return
    if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        ends = column.offsets.to_numpy() * 4
    else:
        column = column.cast(pa.large_string())
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (one more at the end)."""
    inside = ~GAP[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first = inside & cut[:-1]
    first[1:] |= inside[1:] & ~inside[:-1]
    last = inside & cut[1:]
    last[:-1] |= inside[:-1] & ~inside[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes; with lower, A-Z count as a-z."""
    code = _BYTE_CODE_LOWER if lower else _BYTE_CODE
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        n = int(ends[to - 1] - base)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(code[data[base:base + n]] * _power(_BASE, n), out=total[1:])
        s, e = starts[at:to] - base, ends[at:to] - base
        out[at:to] = (total[e] - total[s]) * _power(_INVERSE, n)[s]
        at = to
    return mix(out)


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of width word hashes, in order."""
    n = len(hashes) - width + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k in range(width if n > 0 else 0):
        total = (total ^ hashes[k:k + n]) * np.uint64(0x9FB21C651E98DF25)
        total ^= total >> np.uint64(29)
    return mix(total)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of word hashes, from its start to before its end; runs may be of any length and overlap."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(hashes) + 1)[starts] + (ends - starts).astype(np.uint64))
