"""Token ids of whole texts, with each distinct word encoded once per worker.

A byte-level BPE tokenizer first cuts a text into pieces and encodes each by
itself.  A piece always begins at a single space or line break between two
other characters, after such a line break, and where ASCII punctuation follows
an ASCII letter or digit.  Cutting there leaves the ids as they are.  Most
words were met before, and looking them up by a 64-bit hash of their bytes is
much cheaper than encoding them.  Texts that contain an added token, such as
<|endoftext|>, are encoded whole, as are all texts by other kinds of tokenizers.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lagscope.llm.words import byte_range_hashes, text_slices

#: Places in a worker's table of known words; it starts anew when half full.
PLACES = 1 << 22

_WHITE = np.array([b <= 32 or b == 127 for b in range(256)])
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_PUNCTUATION = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
#: First bytes of UTF-8 characters that may be white space.
_WIDE_WHITE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces that can be encoded by themselves begin, in order."""
    n = len(data)
    padded = np.concatenate([np.full(3, 32, np.uint8), data, np.full(1, 32, np.uint8)])
    at = np.flatnonzero((data == 32) | (data == 10))
    one, two, three, next_ = padded[at + 2], padded[at + 1], padded[at], padded[at + 4]
    white_before = _WHITE[one] | ((one >= 128) & ((two == 0xC2) | _WIDE_WHITE[three]))
    edges = np.zeros(n + 1, bool)
    edges[offsets] = True
    alone = at[~white_before & ~_WHITE[next_] & ~_WIDE_WHITE[next_] & ~edges[at] & ~edges[at + 1]]
    begins = edges[:n]
    begins[alone] = True
    begins[alone[data[alone] == 10] + 1] = True
    begins[1:] |= _ALNUM[data[:-1]] & _PUNCTUATION[data[1:]]
    return np.flatnonzero(begins)


class Encoder:
    """Encodes with the tokenizer of a file; added tokens in a text get their own ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        made = json.loads(self.tokenizer.to_str())
        split = made["pre_tokenizer"] or {}
        self.by_word = (
            split.get("type") == "ByteLevel"
            and split["use_regex"]
            and not split["add_prefix_space"]
            and not made["normalizer"]
        )
        self.added = [t["content"] for t in made["added_tokens"]]
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(PLACES, np.uint64)  # hash of the word at a place, 0 where free
        self.word = np.zeros(PLACES, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or the free place where it belongs."""
        place = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        going = np.arange(len(hashes))
        while len(going):
            there = self.known[place[going]]
            going = going[(there != hashes[going]) & (there != 0)]
            place[going] = (place[going] + 1) & (PLACES - 1)
        return place

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self.whole(words)
        ends = self.ends[-1] + np.cumsum([len(i) for i in ids])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.ends[-1] : ends[-1]] = [t for i in ids for t in i]
        codes = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(words))
        self.ends = np.concatenate([self.ends, ends])
        while len(hashes):  # words that want the same free place take it one at a time
            place = self._find(hashes)
            self.known[place] = hashes
            got = self.known[place] == hashes
            self.word[place[got]] = codes[got]
            hashes, codes = hashes[~got], codes[~got]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each; null counts as empty."""
        if not self.by_word:
            whole = self.whole([t or "" for t in column.to_pylist()])
            return np.array([t for i in whole for t in i], np.uint32), np.array([len(i) for i in whole], np.int64)
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        apart = np.zeros(len(column), bool)
        for token in self.added:
            apart |= pc.match_substring(column, token).fill_null(False).to_numpy(zero_copy_only=False)
        if not apart.any():
            return self._by_word(column)
        ids, counts = self._by_word(pc.if_else(pa.array(apart), pa.scalar(None, column.type), column))
        whole = self.whole(column.filter(pa.array(apart)).to_pylist())
        sizes = [len(i) for i in whole]
        ids = np.insert(ids, np.repeat(np.cumsum(counts)[apart], sizes), np.array([t for i in whole for t in i], np.uint32))
        counts[apart] = sizes
        return ids, counts

    def _by_word(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for _, data, offsets in text_slices(column):
            starts = cuts(data, offsets) if len(data) else np.zeros(0, np.int64)
            hashes = byte_range_hashes(data, starts)
            if 2 * (len(self.ends) + len(starts)) > PLACES:
                self._forget()
            place = self._find(hashes)
            new = np.flatnonzero(self.known[place] == 0)
            if len(new):
                fresh, first = np.unique(hashes[new], return_index=True)
                first = new[first]
                raw, last = data.tobytes(), np.append(starts, len(data))
                self._learn(fresh, [raw[a:b].decode() for a, b in zip(starts[first], last[first + 1])])
                place[new] = self._find(hashes[new])
            word = self.word[place]
            size = self.ends[word + 1] - self.ends[word]
            ends = np.append(0, np.cumsum(size))
            ids.append(self.ids[np.repeat(self.ends[word] - ends[:-1], size) + np.arange(ends[-1])])
            counts.append(np.diff(ends[np.searchsorted(starts, offsets)]))
        return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> Encoder:
    """The encoder of this worker process, which keeps the words it learned from one task to the next."""
    return Encoder(path)
