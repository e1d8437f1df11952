"""What the slowest messages have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagscope.operators.latency import latency_counts
from lagscope.operators.matching import match_pairs
from lagscope.operators.ranks import rows_below


def _digits(number: Column) -> Column:
    return F.length(number.cast("string")).cast("string")


def traced_pairs(source: DataFrame, sink: DataFrame) -> DataFrame:
    """Matched pairs whose source side knows its payload's size and its topic's load in the same second, as numbers of digits."""
    second = F.floor(F.unix_micros("timestamp") / F.lit(1_000_000)).alias("_second")
    load = source.groupBy("topic", second).agg(F.count(F.lit(1)).alias("_load"))
    size = F.coalesce(_digits(F.octet_length("value")), F.lit("none"))
    sized = source.select("key", "topic", "partition", "offset", "timestamp", size.alias("payload"), second)
    return match_pairs(sized.join(load, ["topic", "_second"]).withColumn("load", _digits(F.col("_load"))), sink, source_extra=["payload", "load"])


def slow_traits(pairs: DataFrame, slow_percent: int = 99) -> DataFrame:
    """Per sink topic, trait and level: pairs, slow pairs, and how much more often than usual such a pair is slow.

    A pair is slow if at least ``slow_percent`` % of its topic's pairs have a lower latency."""
    ranked = rows_below(latency_counts(pairs, ["sink_topic"]), ["sink_topic"])
    totals = ranked.groupBy("sink_topic").agg(F.sum("_n").alias("_pairs"))
    slow = ranked.join(totals, "sink_topic").where(100 * F.col("below") >= slow_percent * F.col("_pairs"))
    bounds = totals.join(slow.groupBy("sink_topic").agg(F.min("latency").alias("_bound"), F.sum("_n").alias("_slow")), "sink_topic", "left")

    traits = {
        "source_partition": F.concat_ws("/", "source_topic", F.col("source_partition").cast("string")),
        "sink_partition": F.col("sink_partition").cast("string"),
        "payload": F.col("payload"),
        "load": F.col("load"),
    }
    counted = pairs.groupBy("sink_topic", *[level.alias(f"_{name}") for name, level in traits.items()], "latency").agg(F.count(F.lit(1)).alias("_n"))
    judged = counted.join(bounds, "sink_topic").withColumn("_is_slow", F.coalesce(F.col("latency") >= F.col("_bound"), F.lit(False)))
    levels = F.explode(F.array(*[F.struct(F.lit(name).alias("trait"), F.col(f"_{name}").alias("level")) for name in traits]))
    shares = judged.select("sink_topic", "_pairs", "_slow", "_n", "_is_slow", levels.alias("_t")).groupBy("sink_topic", "_t.trait", "_t.level")
    out = shares.agg(F.sum("_n").alias("pairs"), F.coalesce(F.sum(F.when(F.col("_is_slow"), F.col("_n"))), F.lit(0)).alias("slow_pairs"), F.max(F.col("_slow") / F.col("_pairs")).alias("_usual"))
    return out.select("sink_topic", "trait", "level", "pairs", "slow_pairs", (F.col("slow_pairs") / F.col("pairs") / F.col("_usual")).alias("lift"))
