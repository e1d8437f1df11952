"""Word and shingle hashes of whole texts, computed over Arrow buffers.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Words are hashed to 64 bits without creating a Python string for any of them,
so a core hashes some tens of megabytes of text per second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Texts are hashed together until they hold this many bytes.
SLICE_BYTES = 1 << 21

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95  # odd, hence invertible modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    values = mix((folded + np.uint64(1)) * _STEP)
    values[list(WHITE_SPACE)] = 0
    return values


_VALUES = _byte_values()
_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
#: Also true for ASCII punctuation and control characters.
NOT_IN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of texts of about SLICE_BYTES; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin and end among them.

    ``between`` tells for each byte value whether it separates words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = between[data]
    begins = ~space
    begins[1:] &= space[:-1]
    edges = offsets[:-1]
    edges = edges[edges < len(data)]
    begins[edges] = ~space[edges]
    starts = np.flatnonzero(begins)
    ends = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), ends
    values = _VALUES if between is _IS_SPACE else np.where(between, np.uint64(0), _VALUES)
    sums = np.add.reduceat(values[data] * _powers_of(_BASE, len(data)), starts)
    return mix(sums * _powers_of(pow(_BASE, -1, 1 << 64), len(data))[starts]), ends


def byte_range_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Non-zero hashes of the ranges of bytes from each start to the next, the last to the end."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.add.reduceat(_EXACT[data] * _powers_of(_BASE, len(data)), starts)
    return mix(sums * _powers_of(pow(_BASE, -1, 1 << 64), len(data))[starts]) | np.uint64(1)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` words; a shorter sequence is one shingle, none is none."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out = mix(out + _STEP) + words[k : len(words) - n + 1 + k]
    return mix(out)


def text_shingles(column: pa.Array | pa.ChunkedArray, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, data, offsets in text_slices(column):
        words, ends = word_hashes(data, offsets)
        for a, b in zip(ends[:-1], ends[1:]):
            yield np.unique(shingle_hashes(words[a:b], n))
