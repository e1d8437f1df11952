"""Nearest neighbours by collision counting over query-centred windows.

Vectors are projected onto random lines, and each line keeps its projections
sorted.  Around a query's own projection a window opens on every line; a vector
inside the window of many lines is probably close.  Vectors in at least
``COLLISIONS`` windows are verified by their exact distance.  If the neighbours
found are further away than the windows vouch for, all windows widen - which
regroups the buckets without hashing anything again (virtual rehashing; Huang
et al., 2015).

A vector within distance r of the query falls into a window of half-width r
with probability 0.68 per line, hence into at least 20 of 40 with probability
0.995.

Stated queries are compared with all vectors in blocks: a task holds one block
of vectors and one of queries, whatever the size of the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagscope.llm.tables import keep

LINES, COLLISIONS = 40, 20
#: Rows of a block of vectors, and of a block of queries.
VECTORS, QUERIES = 16_384, 4_096
#: The first radius relative to the best distance among neighbours on a few lines, and the step while too few vectors are close.
START, WIDEN = 1.0, 1.3

#: Vectors with components beyond ``LARGE``, whose squares overflow, are projected at this scale; a power of two loses no digits.
LARGE, SHRINK = 1e140, 2.0**-600


def _matrix(table: pa.Table, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    rows = table["vector"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.float64()))
    return table["id"].to_numpy(), rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances, the same for equal vectors wherever they are stored."""
    with np.errstate(over="ignore", invalid="ignore"):
        total = np.zeros(len(vectors))
        for k in range(vectors.shape[1]):
            total += (vectors[:, k] - query[k]) ** 2
        total = np.sqrt(total)
        far = np.flatnonzero(~np.isfinite(total))
        if len(far):  # the squares overflow, the distance need not
            total[far] = np.sqrt((((vectors[far] * SHRINK) - query * SHRINK) ** 2).sum(axis=1)) / SHRINK
    return total


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, nearest: int, seed: int = 0) -> list[tuple[int, int, float]]:
    """(query, vector, distance) of the nearest vectors of this block; vectors that carry the query's id do not count."""
    lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
    scale = SHRINK if max(np.abs(vectors).max(), np.abs(queries).max()) > LARGE else 1.0
    projected = (vectors * scale) @ lines
    order = np.argsort(projected, axis=0, kind="stable")
    ordered = np.ascontiguousarray(np.take_along_axis(projected, order, axis=0).T)
    order = np.ascontiguousarray(order.T)
    centres, squares = (queries * scale) @ lines, np.einsum("ij,ij->i", vectors, vectors)
    found = []
    for query_id, query, centre in zip(query_ids, queries, centres):
        other = ids != query_id
        wanted = min(nearest, int(other.sum()))
        if not wanted:
            continue
        # A first radius from the neighbours on a few lines; too small a one costs another round, nothing else.
        near = np.unique(np.concatenate([o[max(0, p - nearest) : p + nearest + 1] for o, p in ((order[k], np.searchsorted(ordered[k], centre[k])) for k in range(8))]))
        radius = START * scale * distances(vectors[near], query).min(initial=np.inf, where=other[near] | (len(near) == 1))
        if not np.isfinite(radius) or radius == 0:
            radius = np.abs(projected - centre).max() / 64
        while True:
            low = [np.searchsorted(line, c - radius) for line, c in zip(ordered, centre)]
            high = [np.searchsorted(line, c + radius, "right") for line, c in zip(ordered, centre)]
            inside = np.bincount(np.concatenate([o[a:b] for o, a, b in zip(order, low, high)]), minlength=len(ids))
            close = np.flatnonzero((inside >= COLLISIONS) & other)
            if len(close) < wanted:
                radius = radius * WIDEN if radius > 0 else 1e-300
                continue
            if scale == 1:
                # The product form is fast but rounds; what may be among the nearest is then measured exactly.
                square = query @ query
                rough = squares[close] + square - 2 * (vectors[close] @ query)
                limit = np.partition(rough, wanted - 1)[wanted - 1]
                close = close[rough <= limit + 1e-9 * (square + squares[close])]
            exact = distances(vectors[close], query)
            best = np.lexsort((ids[close], exact))[:wanted]
            furthest = scale * exact[best[-1]]
            if furthest <= radius * (1 + 1e-9):
                break
            radius = furthest  # nothing nearer lies outside so many windows of this width
        found += [(query_id, ids[close[b]], exact[b]) for b in best]
    return found


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (the distance) of each query's nearest vectors.

    ``vectors`` has vec_id and embedding; ``is_query`` selects the queries
    among them.  Unusable vectors and null ids take no part.  Rows that repeat
    a vec_id count once, with the smallest of their vectors.  Only vectors of
    the query's dimension are compared.  Equal distances go to the smaller id;
    distances beyond the largest double are infinite, hence equal.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.where(usable(vector) & F.col("vec_id").isNotNull()).withColumn("query", is_query)
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(vector).alias("vector"), F.max("query").alias("query"))
    rows = keep(rows.withColumn("dimension", F.size("vector")), "vectors")
    count = rows.agg(F.count(F.lit(1)), F.count_if("query")).first()
    blocks, query_blocks = 1 + count[0] // VECTORS, 1 + count[1] // QUERIES

    def spread(own: str, own_blocks: int, other: str, other_blocks: int) -> list[Column]:
        return [F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)]

    stored = rows.select("dimension", *spread("block", blocks, "query_block", query_blocks), "id", "vector")
    asked = rows.where("query").select("dimension", *spread("query_block", query_blocks, "block", blocks), "id", "vector")
    key = ["dimension", "block", "query_block"]

    def search(block: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            dimension = block[0].as_py()
            found = search_block(*_matrix(left, dimension), *_matrix(right, dimension), nearest)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    found = stored.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
