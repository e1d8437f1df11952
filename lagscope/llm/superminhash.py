"""SuperMinHash signatures (O. Ertl, 2017) of many sets at once.

Every element draws a random permutation of the signature's slots, one
position at a time.  Position j offers the slot the value (j, random), and a
slot keeps its smallest value.  As a value of an earlier position always beats
a later one, a set is finished at the first position after which all its slots
are filled: a large set needs one or two positions per element where plain
MinHash evaluates every slot.  Slots of one element are filled without
replacement, which lowers the variance of the estimate for small sets.
"""

from __future__ import annotations

import numpy as np

from lagscope.llm.words import mix

#: Elements handled together; bounds the memory of their permutations.
BLOCK = 1 << 16

_STEP = 0x9E3779B97F4A7C15
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)


def _block(values: np.ndarray, owner: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """Signatures of the sets whose elements are ``values``, each owned by a set."""
    signature = np.full(sets * slots, _EMPTY)
    places = np.tile(np.arange(slots, dtype=np.int16), (len(values), 1))
    row = np.arange(len(values))
    for j in range(slots):
        draw = mix(values + np.uint64((j + 1) * _STEP & 0xFFFFFFFFFFFFFFFF))
        k = j + (((draw >> _32) * np.uint64(slots - j)) >> _32).astype(np.int64)
        slot = places[row, k]
        places[row, k] = places[row, j]
        np.minimum.at(signature, owner * slots + slot, (np.uint64(j) << _32) | (draw & _LOW))
        if j % 2 == 0 or j < 8:
            open_sets = (signature.reshape(sets, slots) == _EMPTY).any(axis=1)
            going = open_sets[owner]
            if not going.any():
                break
            if not going.all():
                values, owner, row = values[going], owner[going], row[going]
    return signature.reshape(sets, slots)


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """One row of ``slots`` values per set; equal values mark equal minima.  An empty set's row holds the largest value."""
    out = np.full((len(sets), slots), _EMPTY)
    # A set larger than a block is signed in parts: the smallest value of a slot is the smallest over its parts.
    parts = [(i, s[a : a + BLOCK]) for i, s in enumerate(sets) for a in range(0, len(s), BLOCK)]
    first = 0
    while first < len(parts):
        last, size = first, 0
        while last < len(parts) and (last == first or size + len(parts[last][1]) <= BLOCK):
            size += len(parts[last][1])
            last += 1
        group = parts[first:last]
        owner = np.repeat(np.arange(len(group)), [len(s) for _, s in group])
        for (i, _), signed in zip(group, _block(np.concatenate([s for _, s in group]), owner, len(group), slots)):
            np.minimum(out[i], signed, out=out[i])
        first = last
    return out
