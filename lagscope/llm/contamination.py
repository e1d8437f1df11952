"""Benchmark passages in documents, found by greedy string tiling.

A benchmark item leaks into a document when tiles - runs of words that both
share, none overlapping another - cover enough of the item.  The order of the
tiles does not matter, so a passage whose sentences were shuffled is caught.

Every window of ``least`` words gets a rolling (Karp-Rabin) hash.  Windows
that a document shares with an item are seeds; seeds in a row make a maximal
match.  The longest match is marked as a tile first; what it leaves of the
others competes again, down to ``least`` words.

The benchmark travels to the tasks in blocks of bounded size, each checked
against all documents; nothing is shuffled.  A block's result is written before
the next block is read, so one block at a time is all that Spark's driver holds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagscope.llm.tables import keep
from lagscope.llm.words import NOT_IN_WORDS, shingle_hashes, text_slices, word_hashes

#: Benchmark text handed to the tasks at once, in bytes.
BLOCK_BYTES = 8 << 20


def tiles(left: np.ndarray, right: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of matching seeds: ``left[i]`` and ``right[i]`` begin equal windows of ``least`` words.

    Returns (begin in left, begin in right, words), longest first; ties go to the smaller positions."""
    order = np.lexsort((left, right - left))
    left, right = left[order], right[order]
    breaks = np.flatnonzero((np.diff(right - left) != 0) | (np.diff(left) != 1)) + 1
    first, last = np.r_[0, breaks], np.r_[breaks, len(left)]
    heap = [(-int(b - a + least - 1), int(left[a]), int(right[a])) for a, b in zip(first, last)]
    heapq.heapify(heap)
    used_left, used_right, found = set(), set(), []
    while heap:
        n, p, q = heapq.heappop(heap)
        free = [k for k in range(-n) if p + k not in used_left and q + k not in used_right]
        if len(free) == -n:
            found.append((p, q, -n))
            used_left.update(range(p, p - n))
            used_right.update(range(q, q - n))
            continue
        begin = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - begin >= least:
                    heapq.heappush(heap, (begin - k, p + free[begin], q + free[begin]))
                begin = k
    return found


class Passages:
    """Seeds of a block of benchmark items."""

    def __init__(self, ids: pa.Array, texts: pa.Array, least: int, share: float):
        self.least, self.share, self.ids = least, share, ids.to_pylist()
        seeds, items, places, self.words = [], [], [], []
        for _, data, offsets in text_slices(texts):
            words, ends = word_hashes(data, offsets, NOT_IN_WORDS)
            for a, b in zip(ends[:-1], ends[1:]):
                if b - a >= least:
                    seeds.append(shingle_hashes(words[a:b], least))
                    items.append(np.full(len(seeds[-1]), len(self.words)))
                    places.append(np.arange(len(seeds[-1])))
                self.words.append(int(b - a))
        seeds = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.items = np.concatenate([*items, np.zeros(0, np.int64)])[order].astype(np.int64)
        self.places = np.concatenate([*places, np.zeros(0, np.int64)])[order].astype(np.int64)
        self.maybe = np.zeros(1 << 22, bool)  # by the lowest bits of a seed: rules most windows out at once
        self.maybe[self.seeds & np.uint64(len(self.maybe) - 1)] = True

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """(row, item, covered share, tiles) for each item that leaks into a text."""
        for first, data, offsets in text_slices(texts):
            words, ends = word_hashes(data, offsets, NOT_IN_WORDS)
            if len(words) < self.least:
                continue
            windows = shingle_hashes(words, self.least)
            at = np.flatnonzero(self.maybe[windows & np.uint64(len(self.maybe) - 1)])
            low, high = (np.searchsorted(self.seeds, windows[at], side) for side in ("left", "right"))
            row = np.searchsorted(ends, at, "right") - 1
            real = (high > low) & (at + self.least <= ends[np.minimum(row + 1, len(ends) - 1)])
            at, low, high, row = at[real], low[real], high[real], row[real]
            if not len(at):
                continue
            entry = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
            at, row = np.repeat(at, high - low), np.repeat(row, high - low)
            item, place = self.items[entry], self.places[entry]
            pair = row * len(self.words) + item
            order = np.argsort(pair, kind="stable")
            for run in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1):
                n = self.words[item[run[0]]]
                found = tiles(place[run], at[run], self.least)
                covered = sum(k for _, _, k in found) / n
                if covered >= self.share:
                    yield first + int(row[run[0]]), int(item[run[0]]), covered, len(found)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[pa.Table, bool]]:
    """The benchmark's items, in blocks of about BLOCK_BYTES, and whether another block follows."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for k in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow(), k + 1 < blocks


def leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, share: float = 0.5) -> DataFrame:
    """One row per document and benchmark item that leaks into it: doc_id, item_id, covered, tiles.

    ``covered`` is the share of the item's words in tiles of at least
    ``least`` words; ``share`` is the smallest that counts.  Words are runs of
    letters, digits and non-ASCII characters, A-Z lower-cased.  Items under
    ``least`` words are too short to be told apart and match nothing; nor do
    null or empty texts.  Repeated rows each give their own result.
    """
    schema = "doc_id long, item_id long, covered double, tiles int"
    found = docs.sparkSession.createDataFrame([], schema)
    for items, more in _blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            passages = Passages(items["item_id"], items["text"], least, share)
            for batch in batches:
                rows = list(passages.leaks(batch.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                        pa.array([passages.ids[r[1]] for r in rows], pa.int64()),
                        pa.array([r[2] for r in rows], pa.float64()),
                        pa.array([r[3] for r in rows], pa.int32()),
                    ],
                    ["doc_id", "item_id", "covered", "tiles"],
                )

        part = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, schema)
        found = found.union(keep(part, "leaks") if more else part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, share: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item (see ``leaks``), columns unchanged."""
    place = docs.columns.index("text")
    for items, more in _blocks(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            passages = Passages(items["item_id"], items["text"], least, share)
            for batch in batches:
                stay = np.ones(batch.num_rows, bool)
                stay[[r[0] for r in passages.leaks(batch.column(place))]] = False
                yield batch.filter(pa.array(stay))

        docs = docs.mapInArrow(clean, docs.schema)
        if more:
            docs = keep(docs, "clean-documents")
    return docs
