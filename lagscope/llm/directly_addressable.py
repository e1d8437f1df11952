"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for token ids.

An id is cut into chunks of 8 bits.  Level 0 holds the lowest chunk of every
id, level 1 the next chunk of the ids that have one, and so on.  A bitmap per
level tells which ids continue, and a rank directory counts the continuing ids
before every 512th, so the chunks of any id are found without decoding others.
"""

from __future__ import annotations

import numpy as np

SPAN = 512

Level = dict[str, bytes]


def encode(ids: np.ndarray) -> list[Level]:
    """The levels of non-negative ids below 2**32."""
    rest, levels = ids.astype(np.uint32), []
    while len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), SPAN), dtype=np.uint32)
        ranks = np.r_[np.uint32(0), np.cumsum(counts[:-1], dtype=np.uint32)]
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": ranks.astype("<u4").tobytes()})
        rest = rest[more] >> 8
    return levels


def get(levels: list[Level], place: int) -> int:
    """The id at one place, read from one chunk per level."""
    value, shift = 0, 0
    for level in levels:
        value |= level["chunks"][place] << shift
        if not level["more"][place >> 3] >> (place & 7) & 1:
            break
        span = place // SPAN
        before = int.from_bytes(level["more"][span * SPAN // 8 : (place >> 3) + 1], "little") & ((1 << (place - span * SPAN)) - 1)
        place = int.from_bytes(level["ranks"][4 * span : 4 * span + 4], "little") + before.bit_count()
        shift += 8
    return value


def decode(levels: list[Level]) -> np.ndarray:
    """All ids as 32-bit integers."""
    value = None
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype("<u4")
        if value is not None:
            more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").view(bool)
            chunks[more] |= value << 8
        value = chunks
    return np.zeros(0, "<u4") if value is None else value
