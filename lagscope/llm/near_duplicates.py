"""Near-duplicate documents by SuperMinHash, banding, verification and union-find.

Two documents are linked when the Jaccard similarity of their word-shingle
sets is at least the threshold; a group is everything reachable over links.

1. A map pass hashes each text to its shingle set and signs it.
2. Documents with equal sets form one class and go on as one row, so any
   number of exact copies costs one comparison.
3. Equal bands of a signature put classes into a common bucket
   (``groups.linked_groups``), where every link is confirmed on full sets.
   Likely links are confirmed pair by pair.  Classes that still share a bucket
   but no group are compared in blocks, so a group of thousands of slightly
   different copies never turns into millions of rows.

With ``BANDS`` bands of ``BAND_ROWS`` values, a link at similarity 0.8 shares
no bucket with probability (1 - 0.8**6)**40, about 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagscope.llm.groups import components, crowded_buckets, linked_groups
from lagscope.llm.superminhash import signatures
from lagscope.llm.tables import keep
from lagscope.llm.words import mix, text_shingles

BANDS, BAND_ROWS = 40, 6
#: Texts signed together.
_TOGETHER = 256
#: Shingles of the texts that are compared together.
BLOCK_SHINGLES = 1 << 20


def _longs(rows: np.ndarray, type_: pa.DataType) -> pa.Array:
    rows = np.ascontiguousarray(rows).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()).cast(type_)


def _sign(shingle: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets = batch.column(0), []
            row = 0
            for s in text_shingles(batch.column(1), shingle):
                sets.append(s)
                row += 1
                if len(sets) == _TOGETHER or row == len(ids):
                    yield _signed(ids.slice(row - len(sets), len(sets)), sets)
                    sets = []

    return sign


def _signed(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    signed = signatures(sets, BANDS * BAND_ROWS)
    bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        bands = mix(bands) + signed[:, k::BAND_ROWS]
    with np.errstate(over="ignore"):
        digest = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64) for f in (lambda s: mix(s + np.uint64(1)), lambda s: mix(s ^ np.uint64(0x5555555555555555)))]
    longs = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(s) for s in sets], pa.int64()), *(pa.array(d.view(np.int64)) for d in digest), _longs(mix(bands), longs)],
        ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
    )


def _similar(shingle: int, percent: int):
    """Keeps the pairs whose full shingle sets reach the threshold; rows arrive sorted by the first text's id."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for batch in batches:
            rights = text_shingles(batch.column(3), shingle)
            kept = []
            for i, right in enumerate(rights):
                text = batch.column(2)[i].as_py()
                if text != last or left is None:
                    last, left = text, next(text_shingles(pa.array([text], pa.string()), shingle))
                common = len(np.intersect1d(left, right, assume_unique=True))
                kept.append(common > 0 and 100 * common >= percent * (len(left) + len(right) - common))
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(kept, pa.bool_())) for k in (0, 1)], ["a", "b"])

    return similar


def _links_between(shingle: int, percent: int):
    """Links (a, b) between different roots of a cluster's blocks; rows arrive sorted by cluster, left and right block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            small = zip(*(batch.column(k).to_pylist() for k in range(6)))
            for (cluster, left, right, block, id_, root), one in zip(small, text_shingles(batch.column(6), shingle)):
                if (cluster, left, right) != key:
                    yield _compared(rows, key, percent)
                    key, rows = (cluster, left, right), []
                rows.append((block, id_, root, one))
        yield _compared(rows, key, percent)

    return search


def _compared(rows: list[tuple[int, int, int, np.ndarray]], key: tuple | None, percent: int) -> pa.RecordBatch:
    found_a, found_b = [], []
    rows = [r for r in rows if len(r[3])]
    if len({r[2] for r in rows}) > 1:
        block, ids, roots = (np.array([r[k] for r in rows]) for k in range(3))
        sizes = np.array([len(r[3]) for r in rows])
        starts = np.cumsum(sizes) - sizes
        known, codes = np.unique(np.concatenate([r[3] for r in rows]), return_inverse=True)
        values, counts = np.unique(roots, return_counts=True)
        # Everything outside the largest group is compared with everything of other groups; that covers all pairs.
        for k in np.flatnonzero(roots != values[np.argmax(counts)]):
            has = np.zeros(len(known), np.int32)
            has[codes[starts[k] : starts[k] + sizes[k]]] = 1
            common = np.add.reduceat(has[codes], starts)
            linked = (100 * common >= percent * (sizes + sizes[k] - common)) & (roots != roots[k])
            if key[1] != key[2]:  # pairs within a block are compared where the block meets itself
                linked &= block != block[k]
            found_a += [ids[k]] * int(linked.sum())
            found_b += ids[linked].tolist()
    return pa.RecordBatch.from_arrays([pa.array(found_a, pa.int64()), pa.array(found_b, pa.int64())], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  A text
    with fewer than ``shingle`` words has its whole sequence as one shingle.
    Null and empty texts have no shingles and link with nothing.  A row with a
    null doc_id has no component and is kept.  Rows repeating a doc_id count
    as one node of the link graph and all appear in the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = keep(
        texts.mapInArrow(_sign(shingle), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"),
        "signatures",
    )
    key = ["set_a", "set_b", "n_shingles"]
    classes = keep(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("id")), "classes")
    # The signature of a class is that of its smallest document.
    heads = keep(
        signed.withColumnRenamed("doc_id", "id").join(classes, [*key, "id"], "left_semi").dropDuplicates(["id", *key]).select("id", "n_shingles", "bands"),
        "class-signatures",
    )

    crowded = crowded_buckets(heads.select(F.explode("bands").alias("bucket"), "id").distinct())
    # Texts are moved once, by a merge join at every size, and only candidates' texts go on from here.
    involved = keep(texts.join(crowded.select(F.col("id").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi"), "candidate-texts")

    def confirm(pairs: DataFrame) -> DataFrame:
        rows = pairs.join(involved.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
        rows = rows.join(involved.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
        return rows.select("a", "b", "left", "right").mapInArrow(_similar(shingle, percent), "a long, b long").distinct()

    def settle(rows: DataFrame) -> DataFrame:
        # Groups that share buckets form a cluster, whose members are compared in blocks of bounded size.
        least = rows.groupBy("bucket").agg(F.min("root").alias("b"))
        clusters = components(rows.join(least, "bucket").select(F.col("root").alias("a"), "b"))
        inside = rows.select("id", "root").distinct().join(clusters.select(F.col("id").alias("root"), F.col("root").alias("top")), "root", "left")
        inside = inside.select("id", "root", F.coalesce("top", "root").alias("cluster")).join(classes.groupBy("id").agg(F.max("n_shingles").alias("n")), "id")
        blocks = inside.groupBy("cluster").agg((1 + F.floor(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
        inside = inside.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        inside = keep(inside.select("cluster", "id", "root", "block", "blocks"), "clusters")
        rows = involved.join(inside, F.col("doc_id") == F.col("id")).select(
            "cluster", "id", "root", "block", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
        )
        rows = rows.select("cluster", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "id", "root", "text")
        key = ["cluster", "left", "right"]
        return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(_links_between(shingle, percent), "a long, b long").distinct()

    found = linked_groups(crowded, confirm, settle)
    placed = classes.join(found, "id", "left").select(*key, F.coalesce("root", "id").alias("component_id"))
    return signed.join(placed, key, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, its columns unchanged.

    Rows that repeat both doc_id and text are copies too: one of them stays.
    """
    judged = near_duplicates(docs, shingle, percent).where("kept").select("doc_id")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    stay = docs.join(judged.distinct(), "doc_id", "left_semi").union(docs.where("doc_id is null")).select(docs.columns)
    single = stay.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return single.union(stay.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))
