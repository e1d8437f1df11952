"""Hot-key detection and salting for joins on message keys.

A single key can hold a large share of a topic (a stuck producer re-sending
one message for weeks).  A plain shuffle join sends all of its rows to one
task.  ``find_hot_keys`` spots such keys from a bounded sample, and
``salted`` spreads each one over several join partitions.

The hot-key list is bounded by construction: only keys holding at least
``hot_share`` of a side's rows qualify, so there are at most ``1 / hot_share``
of them per side, and that bounded list is what gets broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most tasks that ``spread`` asks for beyond the session's own number.
MAX_TASKS = 10_000


@dataclass(frozen=True)
class SkewPolicy:
    """How to treat hot join keys.

    hot_share: a key holding at least this share of a side's rows is split.
    partitions: number of join partitions a key's rows are measured against;
        None reads ``spark.sql.shuffle.partitions``.  A key holding share s of
        a side is split into ceil(s * partitions) salts on that side.
    min_split_rows: a salt never covers fewer rows than this; a side too
        small for any key to fill two such splits is not sampled at all.
    min_split_bytes: a side whose estimated size (from the optimizer's
        statistics, no job run) is under two such splits is not even counted.
    sample_rows: rows sampled per side to estimate key shares.
    seed: sampling seed.
    """

    hot_share: float = 0.002
    partitions: int | None = None
    min_split_rows: int = 1_000_000
    min_split_bytes: int = 64 << 20
    sample_rows: int = 2_000_000
    seed: int = 17

    def max_keys(self) -> int:
        return int(math.ceil(2.0 / self.hot_share))


def _partitions(spark: SparkSession, policy: SkewPolicy) -> int:
    if policy.partitions is not None:
        return int(policy.partitions)
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _estimated_bytes(df: DataFrame) -> float:
    """An upper bound on the size of ``df`` from the optimizer's statistics,
    computed without running a job: the total of its input relations (file
    sizes scaled to the columns read).  The plan's own estimate is not used
    because, without cost-based statistics, a join is estimated as the
    product of its inputs."""
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        total = 0.0
        it = leaves.iterator()
        while it.hasNext():
            total += float(it.next().stats().sizeInBytes())
        return total
    except Exception:
        return float("inf")


def spread(df: DataFrame, keys: list[str], split_bytes: int = 4 << 20) -> DataFrame:
    """``df`` dealt by ``keys`` over a number of tasks that grows with its input
    files, one for each ``split_bytes`` of them and at least the session's
    number.  Topics pack their places and times so tightly that tasks of the
    usual file size would have to sort tens of millions of rows."""
    size = _estimated_bytes(df)
    wanted = math.ceil(size / split_bytes) if math.isfinite(size) else 0
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(min(max(parts, wanted), max(parts, MAX_TASKS)), *keys)


def find_hot_keys(df: DataFrame, key: str, policy: SkewPolicy) -> dict[bytes, int]:
    """Keys of ``df`` worth splitting, mapped to their number of salts.

    Counts a sample of at most about ``sample_rows`` rows; the result has at
    most ``policy.max_keys()`` entries.
    """
    spark = df.sparkSession
    if _estimated_bytes(df) < 2 * policy.min_split_bytes:
        return {}
    total = df.count()
    parts = _partitions(spark, policy)
    split_rows = max(total / parts, policy.min_split_rows, 1)
    if total < 2 * split_rows:
        return {}
    fraction = min(1.0, policy.sample_rows / total)
    keys = df.select(key).where(F.col(key).isNotNull())
    if fraction < 1.0:
        keys = keys.sample(withReplacement=False, fraction=fraction, seed=policy.seed)
    sampled = total * fraction
    rows = (
        keys.groupBy(key)
        .count()
        .where(F.col("count") >= F.lit(policy.hot_share * sampled))
        .orderBy(F.desc("count"))
        .limit(policy.max_keys())
        .collect()
    )
    out: dict[bytes, int] = {}
    for row in rows:
        splits = int(math.ceil(row["count"] / fraction / split_rows))
        if splits > 1:
            out[bytes(row[key])] = min(splits, parts)
    return out


_HOT_SCHEMA = T.StructType(
    [
        T.StructField("_hot_key", T.BinaryType(), False),
        T.StructField("_left_splits", T.IntegerType(), False),
        T.StructField("_right_splits", T.IntegerType(), False),
    ]
)


def hot_key_frame(spark: SparkSession, left: dict[bytes, int], right: dict[bytes, int]) -> DataFrame:
    """Bounded table of hot keys with the salts used on each side."""
    rows = [(bytearray(k), left.get(k, 1), right.get(k, 1)) for k in set(left) | set(right)]
    return spark.createDataFrame(rows, _HOT_SCHEMA)


def salted(
    df: DataFrame, key: str, hot: DataFrame, own: str, other: str, row_id: list[Column]
) -> DataFrame:
    """Attach salt columns ``_salt_left`` and ``_salt_right`` to one side.

    A row takes one salt on its own axis (a hash of its identity, modulo its
    key's splits) and is replicated across every salt of the other side's
    axis.  Joining on (key, _salt_left, _salt_right) then meets each pair of
    rows exactly once, while a hot key's pairs spread over
    left_splits * right_splits tasks.  Keys not in ``hot`` get one salt on
    each axis, so they join exactly as without salting.
    """
    own_splits, other_splits = f"_{own}_splits", f"_{other}_splits"
    joined = df.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    n_own = F.coalesce(F.col(own_splits), F.lit(1))
    n_other = F.coalesce(F.col(other_splits), F.lit(1))
    mine = F.pmod(F.xxhash64(*row_id), n_own.cast("long")).cast("int")
    theirs = F.explode(F.sequence(F.lit(0), n_other - 1))
    return (
        joined.withColumn(f"_salt_{own}", mine)
        .withColumn(f"_salt_{other}", theirs)
        .drop("_hot_key", "_left_splits", "_right_splits")
    )
