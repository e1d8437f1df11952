"""Which conversations begin alike: a trie of turns, built from vertical bitmaps.

Conversations are dealt to shards in ascending order.  A shard keeps one
bitmap of its conversations for every (position, turn).  Intersecting the
bitmap of a node's members with those of the next turns gives its children,
depth first; counted bits are member counts, and members that have no next
turn make the node's end list.  Nodes are then merged over shards: equal
sequences of turns have equal keys, a pair of 64-bit hashes.

Long conversations are divided by position as well, so that a shard is never
larger than SHARD times BLOCK turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagscope.llm.positions import numbered
from lagscope.llm.tables import keep

#: Conversations of one shard, the bits of its bitmaps.
SHARD = 1024
#: Turns of a conversation that lie in one shard.
BLOCK = 1024

_KEY = ["x", "y", "depth"]
_FOUND = "x long, y long, depth long, up_x long, up_y long, conv_id long, n_convs long, words long, ends string"


def shard_nodes(conv: list, at: list, x: list, y: list, above_x: list, above_y: list, words: list, block: int = BLOCK) -> list[tuple]:
    """Rows like ``_FOUND`` of one shard: nodes, and end lists of nodes.

    The arguments describe turns in order of conversation and position.  An
    end of a conversation is a turn with -1 words.  ``above_x`` and ``above_y``
    are the key of the node before a conversation's first turn in this shard.
    """
    starts = [row for row in range(len(conv)) if not row or conv[row] != conv[row - 1] or at[row] % block == 0]
    postings: dict[tuple, int] = {}
    tops: dict[tuple, int] = {}
    for bit, (first, last) in enumerate(zip(starts, [*starts[1:], len(conv)])):
        top = at[first], above_x[first], above_y[first]
        tops[top] = tops.get(top, 0) | 1 << bit
        for row in range(first, last):
            turn = at[row], x[row], y[row]
            postings[turn] = postings.get(turn, 0) | 1 << bit
    found = []
    if (0, 0, 0) in tops:
        members = tops[0, 0, 0]
        found.append((0, 0, 0, None, None, conv[starts[_lowest(members)]], members.bit_count(), 0, None))
    stack = list(tops.items())
    while stack:
        (depth, up_x, up_y), members = stack.pop()
        left = members
        while left:
            first = starts[_lowest(left)]
            row = first + depth - at[first]
            child = members & postings[depth, x[row], y[row]]
            left ^= child
            if words[row] < 0:
                ends = []
                while child:
                    ends.append(str(conv[starts[_lowest(child)]]))
                    child &= child - 1
                found.append((up_x, up_y, depth, None, None, conv[row], 0, 0, ",".join(ends)))
                continue
            key = up_x ^ x[row], up_y ^ y[row]
            found.append((*key, depth + 1, up_x, up_y, conv[row], child.bit_count(), words[row], None))
            if (depth + 1) % block:
                stack.append(((depth + 1, *key), child))
    return found


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _shards(batches: Iterator[pa.RecordBatch], shard: int) -> Iterator[pa.Table]:
    """Tables of the turns of ``shard`` conversations each, or of one block of their turns."""
    held, convs, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(c).to_numpy() for c in (0, 1)])
        new = np.any(np.diff(key, prepend=key[:, :1] if last is None else last) != 0, axis=0)
        new[0] |= last is None
        last, begin = key[:, -1:], 0
        for row in np.flatnonzero(new):
            if convs == shard:
                held.append(batch.slice(begin, row - begin))
                yield pa.Table.from_batches(held)
                held, convs, begin = [], 0, row
            convs += 1
        held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)


def _grow(turns: DataFrame, shard: int, block: int) -> DataFrame:
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _shards(batches, shard):
            columns = zip(*shard_nodes(*(c.to_pylist() for c in table.columns[1:]), block=block))
            types = [pa.int64()] * 8 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in _FOUND.split(", ")])

    ordered = turns.repartitionByRange("block", "conv_id").sortWithinPartitions("block", "conv_id", "at")
    return ordered.select("block", "conv_id", "at", "x", "y", "above_x", "above_y", "words").mapInArrow(grow, _FOUND)


def _end_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's end lists, read in order.  Such a hash cannot be
    shared between tasks; the one for a node reads its lists as a stream."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*(batch.column(c).to_pylist() for c in range(4))):
                if key == node:
                    digest.update(b"," + text.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(text.encode())
            if done:
                yield _hash_batch(done)
        if node:
            yield _hash_batch([(*node, digest.hexdigest())])

    ordered = ends.repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id")
    return ordered.select(*_KEY, "ends").mapInArrow(read, "x long, y long, depth long, ends_sha256 string")


def _hash_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [*_KEY, "ends_sha256"])


def _with_subtrees(nodes: DataFrame) -> DataFrame:
    """Adds up ``n_leaves`` and ``saved_tokens`` over each node's subtree.

    After k steps a node holds the sums down to 2**k levels below it and knows
    its ancestor 2**k levels above, so the number of steps is the logarithm of
    the greatest depth.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    step = 1
    while step <= deepest:
        above = nodes.where(F.col("depth") >= step).groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y"), (F.col("depth") - step).alias("depth"))
        below = above.agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        ups = nodes.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), (F.col("depth") + step).alias("depth"), F.col("up_x").alias("next_x"), F.col("up_y").alias("next_y"))
        summed = nodes.join(below, _KEY, "left").join(ups, ["up_x", "up_y", "depth"], "left")
        nodes = keep(
            summed.select(
                *_KEY,
                F.col("next_x").alias("up_x"),
                F.col("next_y").alias("up_y"),
                *[c for c in nodes.columns if c not in {*_KEY, "up_x", "up_y", "n_leaves", "saved_tokens"}],
                (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            ),
            "trie",
        )
        step *= 2
    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns`` (conv_id, turn, role, text).

    The root stands for no turn at all.  Members of a node are the
    conversations that begin with its turns.  Columns: conv_id, its smallest
    member; depth; parent_conv_id; n_convs, n_children, n_leaves; saved_tokens,
    the words that storing the subtree's turns once would save; ends_sha256,
    the SHA-256 of the comma-joined ids of members without further turns.

    Turns are equal if role and text are; a null one counts as empty.  They are
    ordered by ``turn``, nulls first; turns with equal numbers, repeated rows
    included, all count, in an order that depends on role and text only.  Rows
    with a null conv_id are left out, as are other columns.  ``conversations``
    may name conversations without any turn.  No conversations give no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("turn"), text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    # A turn's hashes include its position, so that those of a sequence can be combined by XOR.
    placed = keep(numbered(hashed, "conv_id", "turn", "a", "b").select("conv_id", "at", F.xxhash64("at", "a").alias("x"), F.xxhash64("at", "b").alias("y"), "words"), "turns")
    ends = placed.groupBy("conv_id").agg(F.count(F.lit(1)).alias("at"))
    if conversations is not None:
        known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("at"))
        ends = ends.union(known).groupBy("conv_id").agg(F.max("at").alias("at"))
    none = F.lit(0).cast("long")
    placed = placed.union(ends.select("conv_id", "at", none, none, F.lit(-1).cast("long"))).withColumn("block", F.expr(f"at div {block}"))
    if placed.where("block > 0").isEmpty():
        placed = placed.withColumn("above_x", none).withColumn("above_y", none)
    else:
        before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        tops = placed.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
        tops = tops.select("conv_id", "block", *[F.bit_xor(c).over(before).alias(f"above_{c}") for c in "xy"]).where("block > 0")
        placed = placed.join(tops, ["conv_id", "block"], "left").na.fill(0, ["above_x", "above_y"])

    found = keep(_grow(placed, shard, block), "shards")
    merged = found.where("n_convs > 0").groupBy(*_KEY)
    nodes = merged.agg(F.max("up_x").alias("up_x"), F.max("up_y").alias("up_y"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("words").alias("words"))
    nodes = keep(nodes, "trie")
    parent = [F.col("up_x").alias("x"), F.col("up_y").alias("y"), (F.col("depth") - 1).alias("depth")]
    children = nodes.where("depth > 0").groupBy(*parent).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, _KEY, "left").na.fill(0, ["n_children"]).join(parents, ["up_x", "up_y", "depth"], "left")
    nodes = nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words"))
    nodes = _with_subtrees(keep(nodes, "trie")).join(_end_hashes(found.where("ends is not null")), _KEY, "left")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
