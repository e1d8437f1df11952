"""One-pass approximate key statistics.

``heavy_hitters`` builds a Misra-Gries summary of at most ``counters`` keys
per group in every input partition (Arrow batches counted inside the task,
reduced whenever a group holds more than four times that many keys, so a
task's memory stays bounded), and merges the summaries with an ordinary
aggregate, so only ``counters`` rows per partition and group cross the
network, never one row per distinct key.

Error bound: in a partition, subtracting the (counters + 1)-th largest count d
from every kept count loses at most d <= n_p / (counters + 1) of any key.
The summaries are written to the working folder once, so that totals per group
are an ordinary aggregate and no task ever holds all summaries of a group.
Adding the total D of those subtractions back gives an estimate between the
true count and the true count plus D <= rows / (counters + 1).
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagscope.sources.storage import new_work_dir

_SUMMARY = T.StructType(
    [
        T.StructField("g", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("kind", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def _summaries(counters: int):
    keep = counters + 1

    def reduce(counts: Counter) -> tuple[Counter, int]:
        """Misra-Gries step: subtract the (counters + 1)-th largest count."""
        if len(counts) <= counters:
            return counts, 0
        floor = heapq.nlargest(keep, counts.values())[-1]
        return Counter({k: n - floor for k, n in counts.items() if n > floor}), floor

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = defaultdict(Counter)
        slack: Counter = Counter()
        totals: Counter = Counter()
        for pdf in batches:
            totals.update(pdf["g"].value_counts(dropna=False).to_dict())
            keyed = pdf[pdf["key"].notna()]
            for (g, key), n in Counter(zip(keyed["g"], keyed["key"])).items():
                counts[g][key] += n
            for g in list(counts):
                if len(counts[g]) > 4 * keep:
                    counts[g], floor = reduce(counts[g])
                    slack[g] += floor
        groups, keys, kinds, ns = [], [], [], []
        for g, total in totals.items():
            kept, floor = reduce(counts.get(g, Counter()))
            for key, n in kept.items():
                groups.append(g)
                keys.append(key)
                kinds.append("c")
                ns.append(n)
            groups += [g, g]
            keys += [None, None]
            kinds += ["d", "t"]
            ns += [slack[g] + floor, int(total)]
        if groups:
            yield pd.DataFrame({"g": groups, "key": keys, "kind": kinds, "n": ns})

    return summarize


def heavy_hitters(rows: DataFrame, group_cols: list[str], min_share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Keys holding at least about ``min_share`` of their group's rows.

    Returns group columns, key (bytes) and est_rows, with
    true <= est_rows <= true + rows / (counters + 1).  Every key with at
    least ``min_share`` of the rows is reported.  Null keys count in the
    group's rows but are never reported.
    """
    sep = "\u0000"
    packed = rows.select(F.concat_ws(sep, *[F.col(c) for c in group_cols]).alias("g"), F.col("key"))
    path = new_work_dir(rows.sparkSession, "key-summaries")
    packed.mapInPandas(_summaries(counters), _SUMMARY).write.parquet(path)
    summary = rows.sparkSession.read.schema(_SUMMARY).parquet(path)
    totals = summary.where("kind <> 'c'").groupBy("g").agg(
        F.sum(F.when(F.col("kind") == "t", F.col("n"))).alias("_total"),
        F.sum(F.when(F.col("kind") == "d", F.col("n"))).alias("_slack"),
    )
    counts = summary.where("kind = 'c'").groupBy("g", "key").agg(F.sum("n").alias("n"))
    est = counts.join(totals, "g").withColumn("est_rows", F.col("n") + F.col("_slack"))
    hits = est.where(F.col("est_rows") >= F.lit(min_share) * F.col("_total"))
    parts = F.split(F.col("g"), sep)
    return hits.select(*[parts[i].alias(c) for i, c in enumerate(group_cols)], "key", "est_rows")
