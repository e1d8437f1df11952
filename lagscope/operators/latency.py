"""Latency statistics over matched pairs.

Every statistic is computed in two steps.  First the pairs are counted per
(group, latency): an ordinary distributed aggregate with map-side combining,
so neither a hot key nor a hot group concentrates raw pairs in one task.
Then each group's exact percentiles are taken over those (latency, count)
rows with ``percentile(..., frequency)``, whose buffer holds one entry per
distinct millisecond rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagscope.functions.columns import MICROS_PER_HOUR, exact_percentiles, floor_time


def _pct_name(q: float) -> str:
    digits = f"{q:.6f}".split(".")[1].rstrip("0")
    return f"p{digits}_ms" if len(digits) > 1 else f"p{digits}0_ms"


def latency_counts(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pairs counted per group and latency value."""
    return pairs.groupBy(*group_cols, "latency").agg(F.count(F.lit(1)).alias("_n"))


def latency_stats(
    pairs: DataFrame,
    group_cols: Sequence[str] = (),
    percentiles: Sequence[float] = (0.5, 0.99),
    *,
    with_mean: bool = True,
    with_min: bool = False,
    with_max: bool = False,
    with_negative: bool = False,
    breach_above_ms: int | None = None,
) -> DataFrame:
    """Per-group pair count and latency statistics.

    ``group_cols`` name columns of ``pairs``; add derived ones (an hour, a
    run) with ``withColumn`` first.  Columns: the group columns, ``pairs``, then as asked ``negative_pairs``,
    ``breaches`` (latency above ``breach_above_ms``), ``min_ms``, ``max_ms``,
    ``mean_ms`` and one ``pNN_ms`` column per percentile (exact, interpolated).
    With no group columns the result is one row even for no pairs: counts 0,
    statistics null.
    """
    counted = latency_counts(pairs, group_cols)
    keys = list(group_cols)
    aggs = [F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("pairs")]
    if with_negative:
        aggs.append(F.coalesce(F.sum(F.when(F.col("latency") < 0, F.col("_n"))), F.lit(0)).cast("long").alias("negative_pairs"))
    if breach_above_ms is not None:
        aggs.append(
            F.coalesce(F.sum(F.when(F.col("latency") > F.lit(breach_above_ms), F.col("_n"))), F.lit(0))
            .cast("long")
            .alias("breaches")
        )
    if with_min:
        aggs.append(F.min("latency").alias("min_ms"))
    if with_max:
        aggs.append(F.max("latency").alias("max_ms"))
    if with_mean:
        weighted = F.sum(F.col("latency").cast("decimal(38,0)") * F.col("_n"))
        aggs.append((weighted.cast("double") / F.sum("_n")).alias("mean_ms"))
    if percentiles:
        aggs.append(exact_percentiles("latency", percentiles, "_n").alias("_pcts"))
    out = counted.groupBy(*keys).agg(*aggs)
    if percentiles:
        out = out.select(
            *[c for c in out.columns if c != "_pcts"],
            *[F.col("_pcts")[i].alias(_pct_name(q)) for i, q in enumerate(percentiles)],
        )
    return out


def hour_of(ts: str | Column) -> Column:
    """Whole UTC hour holding ``ts``."""
    return floor_time(ts, MICROS_PER_HOUR)


def magnitude_bucket(latency: str | Column) -> Column:
    """-1 for a negative latency, 0 for zero, otherwise its number of decimal
    digits (1 for 1-9 ms, 2 for 10-99 ms, ...)."""
    v = F.col(latency) if isinstance(latency, str) else latency
    return (
        F.when(v < 0, F.lit(-1))
        .when(v == 0, F.lit(0))
        .otherwise(F.length(v.cast("string")))
        .cast("int")
    )


def latency_sketches(pairs: DataFrame, group_cols: Sequence[str], k: int = 1000) -> DataFrame:
    """Per group: pair count and a KLL quantile sketch of latency (binary).

    Sketches of different groups merge without the pairs
    (``merge_latency_sketches``), so hourly sketches roll up to days or
    weeks for long-running dashboards.  Larger ``k`` means smaller rank
    error and larger sketches."""
    return pairs.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.call_function("kll_sketch_agg_bigint", F.col("latency"), F.lit(int(k))).alias("sketch"),
    )


def merge_latency_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge latency sketches (and add up pairs) per coarser group."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("pairs").cast("long").alias("pairs"),
        F.call_function("kll_merge_agg_bigint", F.col("sketch")).alias("sketch"),
    )


def sketch_quantile(sketch: str | Column, q: float) -> Column:
    """A latency value of the sketch at rank fraction ``q``."""
    col = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.call_function("kll_sketch_get_quantile_bigint", col, F.lit(float(q)))
