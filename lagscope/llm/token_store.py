"""A table of token ids with random access to every token.

Texts are encoded in ascending doc_id order, each followed by an end id, and
stored in blocks of whole documents as directly addressable codes.  A store is
a Parquet table, so it can live wherever Spark writes, and a lost executor's
share is written again by Spark.  One row is one block:

    shard, block        order of the blocks
    doc_ids             the block's documents, in order
    ends                number of the block's ids up to and with each document
    levels              chunks, continuation bitmap and rank directory per level
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagscope.llm import directly_addressable as codes

#: A block ends with the document that reaches this many ids.
BLOCK_IDS = 1 << 20

SCHEMA = "shard int, block int, doc_ids array<long>, ends array<long>, levels array<struct<chunks: binary, more: binary, ranks: binary>>"
_LEVELS = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))


def _row(shard: int, block: int, doc_ids: list, counts: list, ids: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([shard], pa.int32()),
            pa.array([block], pa.int32()),
            pa.array([doc_ids], pa.list_(pa.int64())),
            pa.array([np.cumsum(counts)], pa.list_(pa.int64())),
            pa.array([codes.encode(np.concatenate(ids))], _LEVELS),
        ],
        ["shard", "block", "doc_ids", "ends", "levels"],
    )


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) and write the store to ``path``.

    A null text is stored as an empty one, which is the end id alone.  Rows
    with a null doc_id come first; rows with equal ids are ordered by a hash of
    their text.  ``tokenizer`` is a file of the tokenizers library that every
    executor can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        from lagscope.llm.encoder import worker_encoder

        encoder = worker_encoder(tokenizer)
        shard, block, doc_ids, counts, ids, size = TaskContext.get().partitionId(), 0, [], [], [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                encoded, lengths = encoder.encode(part.column(1))
                for doc_id, one in zip(part.column(0).to_pylist(), np.split(encoded, np.cumsum(lengths)[:-1])):
                    doc_ids.append(doc_id)
                    counts.append(len(one) + 1)
                    ids += [one, np.array([end_id], np.uint32)]
                    size += counts[-1]
                    if size >= BLOCK_IDS:
                        yield _row(shard, block, doc_ids, counts, ids)
                        block, doc_ids, counts, ids, size = block + 1, [], [], [], 0
        if doc_ids:
            yield _row(shard, block, doc_ids, counts, ids)

    tie = F.xxhash64("text")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(encode, SCHEMA).write.parquet(path)


def _levels(row: pa.StructScalar | list) -> list[dict[str, bytes]]:
    return [{k: v.as_py() for k, v in level.items()} for level in row]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32, shard, block.

    ``start`` counts the ids of all documents before it.  The checksum is the
    unsigned CRC-32 of the document's ids, end id included, as little-endian
    unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shard, block, doc_ids, ends, levels = (batch.column(c)[k] for c in range(5))
                raw = codes.decode(_levels(levels)).tobytes()
                ends = ends.values.to_numpy()
                starts = np.append(0, ends[:-1])
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.values,
                        pa.array(starts, pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends)], pa.int64()),
                        pa.array([shard.as_py()] * n, pa.int32()),
                        pa.array([block.as_py()] * n, pa.int32()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "shard", "block"],
                )

    store = spark.read.schema(SCHEMA).parquet(path)
    # Offsets come from one number per block, summed up within shards and over shards.
    sizes = store.select("shard", "block", F.coalesce(F.element_at("ends", -1), F.lit(0)).alias("size"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("total"))
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before.orderBy("shard")), F.lit(0)).alias("shard_start"))
    inner = F.coalesce(F.sum("size").over(before.partitionBy("shard").orderBy("block")), F.lit(0))
    offsets = sizes.select("shard", "block", inner.alias("inner")).join(shards, "shard")
    offsets = offsets.select("shard", "block", (F.col("shard_start") + F.col("inner")).alias("before"))
    decoded = store.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long, shard int, block int")
    return decoded.join(offsets, ["shard", "block"]).select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "shard", "block")


def token_at(spark: SparkSession, path: str, shard: int, block: int, place: int) -> int:
    """One id of a block, found through its rank directories."""
    row = spark.read.schema(SCHEMA).parquet(path).where((F.col("shard") == shard) & (F.col("block") == block)).select("levels").first()
    return codes.get([level.asDict() for level in row.levels], place)
