"""Exact ranks and percentiles of values of any spread.

``percentile`` keeps every distinct value of a group in one task.  Here the
values are counted by ranges first: a value's rank is the number of rows in
lower ranges plus that within its own.  Four levels of ranges, each 65,536
times finer than the last, cover all 64-bit values, so no task ever orders more
than 65,536 values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LEVEL_BITS = 16


def rows_below(counts: DataFrame, groups: Sequence[str], value: str = "latency", n: str = "_n") -> DataFrame:
    """``counts`` (one row per group and value, occurring ``n`` times) with ``below``, the group's rows with a lower value.

    Rows with a null value are left out; groups must not be null."""
    counts = counts.where(F.col(value).isNotNull())
    above = None
    for shift in range(64 - _LEVEL_BITS, -1, -_LEVEL_BITS):
        ranged = counts.withColumn("_range", F.shiftright(F.col(value), shift))
        if shift:
            ranged = ranged.groupBy(*groups, "_range").agg(F.sum(n).alias(n))
        ranged = ranged.withColumn("_parent", F.lit(0) if above is None else F.shiftright("_range", _LEVEL_BITS))
        lower = Window.partitionBy(*groups, "_parent").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        ranged = ranged.withColumn("below", F.coalesce(F.sum(n).over(lower), F.lit(0)))
        if above is not None:
            ranged = ranged.join(above, [*groups, "_parent"]).withColumn("below", F.col("below") + F.col("_above")).drop("_above")
        above = ranged.select(*groups, F.col("_range").alias("_parent"), F.col("below").alias("_above"))
    return ranged.drop("_range", "_parent")


def spread_percentiles(counts: DataFrame, groups: Sequence[str], qs: Sequence[float], value: str = "latency", n: str = "_n") -> DataFrame:
    """Per group the exact interpolated percentiles ``qs`` as an array ``percentiles``: value h = q (rows - 1), counted from 0."""
    ranked = rows_below(counts, groups, value, n)
    totals = counts.where(F.col(value).isNotNull()).groupBy(*groups).agg(F.sum(n).alias("_rows"))
    joined = ranked.join(totals, list(groups)) if groups else ranked.join(F.broadcast(totals))
    found = []
    for k, q in enumerate(qs):
        place = F.lit(float(q)) * (F.col("_rows") - 1)
        for end, rank in (("lo", F.floor(place)), ("hi", F.ceil(place))):
            holds = (F.col("below") <= rank) & (rank < F.col("below") + F.col(n))
            found.append(F.max(F.when(holds, F.col(value))).alias(f"_{end}{k}"))
        found.append(F.max(place - F.floor(place)).alias(f"_part{k}"))
    points = joined.groupBy(*groups).agg(*found)
    between = [F.col(f"_lo{k}") + F.col(f"_part{k}") * (F.col(f"_hi{k}") - F.col(f"_lo{k}")) for k in range(len(qs))]
    return points.select(*groups, F.array(*between).alias("percentiles"))
