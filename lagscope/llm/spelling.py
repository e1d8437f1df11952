"""Spelling variants of a vocabulary: frequent words and the rarer ones a letter away.

The vocabulary is put into Bloom filters, one per word length, each made of
64-bit blocks.  Every word then makes its edits (a letter deleted, a letter
replaced) as hashes and probes the filter of the edit's length.  Nearly all
edits are no words and end there.  The few positives are joined with the
vocabulary, and the two words compared, which removes false ones.  A letter
inserted is a letter deleted seen from the other word.

The filters of all lengths make up one row of blocks.  It is broadcast in
pieces of bounded size, one after another, however large the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagscope.llm.tables import keep
from lagscope.llm.words import mix

#: Blocks of the filters broadcast at once: 32 MB.
PIECE = 1 << 22
#: Bits that a block has per word, and bits that a word sets in its block.
BITS_PER_WORD, MARKS = 24, 5
#: Letters whose edits are made at once.
LETTERS_AT_ONCE = 1 << 13

_BASE = 0xD1342543DE82EF95  # odd, hence invertible modulo 2**64
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_EDITS = "id long, length long, hash long"


def word_runs(docs: DataFrame, letters: str = r"[A-Za-zÀ-ÿ]+") -> DataFrame:
    """One row (doc_id, word) per run of letters of ``docs`` (doc_id, text), A-Z lower-cased; a null text has none."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(letters), F.lit(0))).alias("word"))
    ascii_only = F.octet_length("word") == F.char_length("word")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return found.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", capitals, capitals.lower())))


@dataclass
class Letters:
    """The letters of some words in one row, and what hashing needs of each."""

    owner: np.ndarray  # the word that a letter belongs to
    code: np.ndarray
    length: np.ndarray  # of each word
    power: np.ndarray  # _BASE to the letter's place in its word
    before: np.ndarray  # hash of the letters before it
    hashes: np.ndarray  # of each word

    @classmethod
    def of(cls, words: list[str]) -> Letters:
        code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        length = np.array([len(word) for word in words], np.int64)
        starts = np.cumsum(length) - length
        powers = np.full(length.max(initial=1), _BASE, np.uint64)
        powers[0] = 1
        owner = np.repeat(np.arange(len(words)), length)
        power = np.multiply.accumulate(powers)[np.arange(len(code)) - starts[owner]]
        sums = np.append(np.uint64(0), np.cumsum(letter_values(code) * power))
        return cls(owner, code, length, power, sums[:-1] - sums[starts[owner]], sums[starts + length] - sums[starts])


def letter_values(code: np.ndarray) -> np.ndarray:
    return mix((code + np.uint64(1)) * _STEP)


@dataclass
class Layout:
    """Where the filter of each word length lies in the row of blocks."""

    lengths: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, counts: dict[int, int]) -> Layout:
        lengths = np.array(sorted(counts), np.int64)
        return cls(lengths, np.array([1 + counts[n] * BITS_PER_WORD // 64 for n in lengths.tolist()], np.uint64))

    @property
    def blocks(self) -> int:
        return int(self.sizes.sum())

    def probe(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash, -1 where no word has its length, and the bits to look for."""
        hashes = mix(hashes)
        at = np.minimum(np.searchsorted(self.lengths, lengths), len(self.lengths) - 1)
        starts = np.cumsum(self.sizes) - self.sizes
        block = (starts[at] + ((hashes >> np.uint64(32)) * self.sizes[at] >> np.uint64(32))).astype(np.int64)
        bits = np.zeros(len(hashes), np.uint64)
        for k in range(MARKS):
            bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
        return np.where(self.lengths[at] == lengths, block, -1), bits


def edits(words: list[str], alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word, length, hash) of all words with a letter less, and with a letter replaced by a later one of ``alphabet``.

    No two edits of a word are the same."""
    letters = Letters.of(words)
    values, size = letter_values(alphabet), letters.length[letters.owner]
    for first in range(0, len(letters.code), LETTERS_AT_ONCE):
        part = slice(first, first + LETTERS_AT_ONCE)
        owner, code, power, before = letters.owner[part], letters.code[part], letters.power[part], letters.before[part]
        own = letter_values(code) * power
        shorter = before + (letters.hashes[owner] - before - own) * _INVERSE
        # Of equal letters in a row only the last is deleted.
        following = letters.code[first + 1 : first + 1 + len(code)]
        same = np.zeros(len(code), bool)
        same[: len(following)] = (following == code[: len(following)]) & (letters.owner[first + 1 : first + 1 + len(code)] == owner[: len(following)])
        yield owner[~same], size[part][~same] - 1, shorter[~same]
        at, letter = np.nonzero(alphabet[None, :] > code[:, None])
        yield owner[at], size[part][at], letters.hashes[owner[at]] - own[at] + values[letter] * power[at]


def _vocabulary(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(id, word, n, length, hash) of frequent words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = Letters.of(batch.column(0).to_pylist())
            columns = [batch.column(0), batch.column(1), pa.array(letters.length), pa.array(letters.hashes.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "length", "hash"])

    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    hashes = counted.mapInArrow(hashed, "word string, n long, length long, hash long")
    return keep(hashes.withColumn("id", F.monotonically_increasing_id()), "vocabulary")


def _letters_used(vocabulary: DataFrame) -> np.ndarray:
    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.unique(Letters.of(batch.column(0).to_pylist()).code)
            yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64))], ["code"])

    found = vocabulary.select("word").mapInArrow(used, "code long").distinct().collect()  # no more than Unicode has
    return np.array(sorted(row.code for row in found), np.uint64)


def _filter_piece(vocabulary: DataFrame, layout: Layout, first: int) -> np.ndarray:
    """PIECE blocks of the filters from ``first`` on."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = layout.probe(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy())
            here = (block >= first) & (block < first + PIECE)
            yield pa.RecordBatch.from_arrays([pa.array(block[here] - first), pa.array(bits[here].view(np.int64))], ["block", "bits"])

    filled = vocabulary.select("hash", "length").mapInArrow(marks, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(min(PIECE, layout.blocks - first), np.uint64)
    blocks[filled["block"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return blocks


def _positives(vocabulary: DataFrame, layout: Layout, alphabet: np.ndarray, first: int) -> DataFrame:
    """Edits (id, length, hash) that one piece of the filters takes for words."""
    blocks = vocabulary.sparkSession.sparkContext.broadcast(_filter_piece(vocabulary, layout, first))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = blocks.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for word, length, hashes in edits(batch.column(1).to_pylist(), alphabet):
                block, bits = layout.probe(hashes, length)
                here = np.flatnonzero((block >= first) & (block < first + len(known)))
                here = here[known[block[here] - first] & bits[here] == bits[here]]
                columns = [ids[word[here]], length[here], hashes[here].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "length", "hash"])

    return keep(vocabulary.select("id", "word").mapInArrow(probe, _EDITS), "edits")


def _near(vocabulary: DataFrame) -> DataFrame:
    """(id, near_id, near, near_n) for any two words that differ by one letter, both ways round."""
    counts = {row["length"]: row["count"] for row in vocabulary.groupBy("length").count().collect()}
    layout, alphabet = Layout.of(counts), _letters_used(vocabulary)
    found = vocabulary.sparkSession.createDataFrame([], _EDITS)
    for first in range(0, layout.blocks, PIECE):
        found = found.union(_positives(vocabulary, layout, alphabet, first))
    other = vocabulary.select("length", "hash", F.col("id").alias("b"), F.col("word").alias("b_word"), F.col("n").alias("b_n"))
    own = vocabulary.select("id", F.col("word").alias("a_word"), F.col("n").alias("a_n"))
    pairs = found.join(other, ["length", "hash"]).join(own, "id").where(F.levenshtein("a_word", "b_word", 1) == 1)
    ways = F.array(
        F.struct("id", F.col("b").alias("near_id"), F.col("b_word").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("id"), F.col("id").alias("near_id"), F.col("a_word").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.explode(ways).alias("way")).select("way.*")


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root) from (id, root) with each root replaced by its own, to the last.
    A form is several times as frequent as its word, so chains are short."""
    while True:
        further = forms.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = keep(forms.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per frequent word of ``words`` (word), which has a row for every occurrence.

    Frequent words have at least ``min_length`` code points and ``min_count``
    occurrences.  Two of them are near if one inserted, deleted or replaced
    code point turns one into the other.  Columns: word; n, its occurrences;
    n_near, its near words; form, the most frequent of these (the first in
    code-point order of equal ones) if it occurs at least ``ratio`` times as
    often as the word, else null; form_n, the form's occurrences; root, the
    last form of the forms' forms, or the word itself.

    Nulls are no words.  Other columns are left out.  No words give no rows.
    """
    vocabulary = _vocabulary(words, min_length, min_count)
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near", "near_id")).alias("best")
    near = _near(vocabulary).groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best)
    judged = vocabulary.select("id", "word", "n").join(near, "id", "left")
    known = F.col("best.minus_n") <= -ratio * F.col("n")
    form = [F.when(known, F.col(c)).alias(name) for c, name in (("best.near", "form"), ("best.near_id", "form_id"))]
    judged = keep(judged.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *form, F.when(known, -F.col("best.minus_n")).alias("form_n")), "forms")
    roots = _roots(judged.where("form_id is not null").select("id", F.col("form_id").alias("root")))
    named = roots.join(vocabulary.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return judged.join(named, "id", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
