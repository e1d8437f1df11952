"""Token counts of whole texts, huge ones counted in overlapping chunks.

A huge text is cut into chunks that spread over tasks.  Neighbouring chunks
share an overlap, and both are encoded with offsets.  They are spliced at a
place in the overlap where a word begins in both.  Such a place is stable:
tokenizers cut texts into words from left to right and encode each word by
itself, so from a common beginning on both encodings go on alike.  Two places
prove nothing and are left out: the beginning of the later chunk, which may
lie inside a word, and places so near the end of the earlier chunk that more
text could still change them.  Where no stable place is left, as within one
very long word, the text is cut again with wider overlaps, up to one chunk.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagscope.llm.tables import keep

#: Texts of more characters are cut into chunks of this size.
CHUNK = 1 << 16
#: Characters that neighbouring chunks share at first.
OVERLAP = 1 << 10
#: How much wider the overlaps get when chunks cannot be spliced.
WIDER = 8

_SEAMS = "digest string, chunks long, seam long, place long, before long, after long"


class JsonCounter:
    """Counts with a file of the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        from lagscope.llm.encoder import worker_encoder

        with open(path, encoding="utf-8") as file:
            made = json.load(file)
        # A post-processor would move offsets away from where words begin.
        self.tokenizer = Tokenizer.from_str(json.dumps(made | {"truncation": None, "padding": None, "post_processor": None}))
        self.reach = 2 + max((len(token["content"]) for token in made["added_tokens"]), default=0)
        self.encoder = worker_encoder(path)
        self.encoder.tokenizer.no_truncation()
        self.encoder.tokenizer.no_padding()

    def counts(self, texts: pa.Array) -> np.ndarray:
        return self.encoder.encode(texts)[1]

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Where words begin, the number of tokens before each, and that of all tokens."""
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        first = np.flatnonzero(np.diff(np.array(encoded.word_ids, np.int64), prepend=-1))
        return np.array([begin for begin, _ in encoded.offsets], np.int64)[first], first, len(encoded)


class ModelCounter:
    """Counts with a file of the sentencepiece library, whose words begin with a space."""

    reach = 2

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)

    def counts(self, texts: pa.Array) -> np.ndarray:
        return np.array([len(ids) for ids in self.processor.encode([t or "" for t in texts.to_pylist()], num_threads=1)], np.int64)

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Where words begin, the number of tokens before each, and that of all tokens."""
        pieces = self.processor.encode(text, return_type="proto").pieces
        spaced = [piece.piece.startswith("▁") for piece in pieces]
        blank = [not piece.piece.strip("▁") for piece in pieces]
        # A run of spaces may be dealt otherwise to its pieces, so only words after letters count.
        first = [0] * bool(pieces) + [i for i in range(1, len(pieces)) if spaced[i] and not blank[i] and not blank[i - 1]]
        # Pieces tell their place in bytes; characters begin at bytes that do not continue one.
        begins = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        characters = np.append(0, np.cumsum(begins))
        return characters[[pieces[i].begin for i in first]], np.array(first, np.int64), len(pieces)


def open_counter(path: str) -> JsonCounter | ModelCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
    return ModelCounter(path) if path.endswith(".model") else JsonCounter(path)


def seams(counter: JsonCounter | ModelCounter, text: str, seam: int, last: bool, chunk: int, overlap: int) -> list[tuple]:
    """(seam, place, tokens before it in the earlier chunk, tokens before it in the later one).

    ``text`` is the chunk between the seams ``seam`` - 1 and ``seam``.  The last
    chunk ends with a seam of its own, which holds all of its tokens.
    """
    places, before, total = counter.words(text)
    rows = []
    if seam:
        here = (places < overlap) & (before > 0)
        rows += [(seam - 1, int(p), None, int(n)) for p, n in zip(places[here], before[here])]
    if last:
        return [*rows, (seam, -1, total, 0)]
    here = (places >= chunk) & (places + counter.reach <= chunk + overlap)
    return rows + [(seam, int(p) - chunk, int(n), None) for p, n in zip(places[here], before[here])]


def _splice(texts: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """(digest, n_tokens) of texts (digest, text), null where two chunks have no stable place in common."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch.column(0), batch.column(1)):
                digest, text = digest.as_py(), text.as_py()
                chunks = max(1, -(-(len(text) - overlap) // chunk))
                for k in range(chunks):
                    part = text[k * chunk :] if k == chunks - 1 else text[k * chunk : (k + 1) * chunk + overlap]
                    yield pa.RecordBatch.from_pylist([{"digest": digest, "chunks": chunks, "seam": k, "text": part}], parts)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = open_counter(tokenizer)
        for batch in batches:
            for row in range(batch.num_rows):
                digest, chunks, seam, text = (batch.column(c)[row].as_py() for c in range(4))
                found = seams(counter, text, seam, seam == chunks - 1, chunk, overlap)
                head = [pa.array([digest] * len(found), pa.string()), pa.array([chunks] * len(found), pa.int64())]
                columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 4
                yield pa.RecordBatch.from_arrays(head + columns, ["digest", "chunks", "seam", "place", "before", "after"])

    parts = pa.schema({"digest": pa.string(), "chunks": pa.int64(), "seam": pa.int64(), "text": pa.string()})
    # Equal texts are encoded once, and the chunks of one text in many tasks.
    chunks = texts.mapInArrow(cut, "digest string, chunks long, seam long, text string").dropDuplicates(["digest", "seam"])
    places = chunks.mapInArrow(encode, _SEAMS).groupBy("digest", "chunks", "seam", "place")
    common = places.agg(F.max("before").alias("before"), F.max("after").alias("after")).where("before is not null and after is not null")
    spliced = common.groupBy("digest", "chunks", "seam").agg(F.min_by(F.col("before") - F.col("after"), "place").alias("tokens"))
    whole = F.when(F.count("seam") == F.col("chunks"), F.sum("tokens"))
    counted = spliced.groupBy("digest", "chunks").agg(whole.alias("n_tokens"))
    return texts.select("digest").distinct().join(counted, "digest", "left").select("digest", "n_tokens")


def _long_counts(texts: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    done = None
    while True:
        counted = keep(_splice(texts, tokenizer, chunk, overlap), "spliced")
        whole = counted.where("n_tokens is not null")
        done = whole if done is None else done.union(whole)
        left = counted.where("n_tokens is null").select("digest")
        if left.isEmpty():
            return done
        texts, overlap = texts.join(left, "digest", "left_semi"), WIDER * overlap
        chunk = max(chunk, 4 * overlap)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    The tokenizer adds no special tokens of its own; those standing in a text
    count as the library takes them.  ``tokenizer`` is a .json file of the
    tokenizers library or a .model file of sentencepiece that every executor
    can open.  A null text counts as an empty one and has no tokens.  Repeated
    rows and null doc_ids stay as they are; other columns are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = open_counter(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                counted = pa.array(counter.counts(part.column(2)), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), counted], ["doc_id", "n_bytes", "n_tokens"])

    if not 0 < overlap < chunk:
        raise ValueError("chunks must be longer than their overlap")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = docs.where(F.length("text") <= chunk).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    long = docs.where(F.length("text") > chunk).withColumn("digest", F.sha2("text", 256))
    spliced = _long_counts(long.select("digest", "text"), tokenizer, chunk, overlap)
    counted = counted.union(long.select("doc_id", "n_bytes", "digest").join(spliced, "digest").select("doc_id", "n_bytes", "n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
