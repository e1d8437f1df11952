"""Groups of near copies from buckets, without comparing all pairs of a bucket.

Rows that share a bucket are candidates for a link.  A bucket of m near copies
has m * m / 2 pairs, but m - 1 links that hold already connect it.  So a few
likely candidates per row are confirmed first; after that only rows that share
a bucket but no group need a look, and none of these is left out.  The groups
are the connected components of the full link graph.

All work here is joins and aggregates: components come from a distributed
union-find, in which every node hooks to the smallest node it knows until
nothing changes (alternating stars, Kiveris et al. 2014).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagscope.llm.tables import keep


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(id, root) for every node of the edges (a, b) of long ids that is not itself the smallest of its component."""
    edges = keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = keep(edges.where("a <> b").distinct(), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))


def crowded_buckets(members: DataFrame) -> DataFrame:
    """``members`` (bucket, id) of buckets with several ids, with the smallest of them as hub."""
    members = members.repartition("bucket")  # one shuffle serves the aggregate and the join
    shared = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").drop("last")
    return keep(members.join(shared, "bucket"), "buckets")


def linked_groups(
    crowded: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    settle: Callable[[DataFrame], DataFrame],
    first_links: int = 2,
) -> DataFrame:
    """(id, root) of every id linked with a smaller one, directly or through others.

    ``crowded`` comes from ``crowded_buckets``; only ids that share a bucket
    can be linked.  ``confirm`` keeps the rows of (a, b) that are links.  It
    is asked about ``first_links`` likely candidates per id, which affects
    speed, not the result.  ``settle`` gets rows (bucket, id, root) of the
    buckets that then still hold several groups, and returns links (a, b)
    between different roots: for any two groups that a link connects at least
    one.
    """
    # The more buckets an id shares with a hub, the likelier they are linked.
    best = Window.partitionBy("b").orderBy(F.desc("n"), "a")
    likely = crowded.where("id <> hub").groupBy(F.col("hub").alias("a"), F.col("id").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    likely = likely.withColumn("n", F.row_number().over(best)).where(F.col("n") <= first_links).select("a", "b")
    found = components(keep(confirm(likely), "links"))

    # What is left: ids of one bucket that are not in one group yet.
    placed = crowded.join(found, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
    split = placed.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("bucket")
    more = keep(settle(keep(placed.join(split, "bucket"), "open-buckets")), "links")
    if more.isEmpty():
        return found
    return components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).union(more.select("a", "b")))
