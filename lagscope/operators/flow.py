"""How messages flow through a pipeline: the order they keep and how many are on their way.

Both start from one row per key and end, so repeats never multiply and a hot
key is reduced before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagscope.functions.columns import MICROS_PER_MINUTE, floor_time
from lagscope.operators.envelopes import DEFAULT_CHUNK, prior_max


def delivery_order(source: DataFrame, sink: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per sink topic: deliveries, how many were overtaken, and max_behind.

    A key's origin is its earliest source row, and its delivery its first row
    in a partition of a sink topic.  A delivery is overtaken if a later
    message of its origin's partition lies at a lower offset of the same sink
    partition; ``max_behind`` is the largest difference of their origin
    offsets (0 if none).  Null keys and keys without a source row are left out.
    """
    first = F.min(F.struct("timestamp", "topic", "partition", "offset"))
    origin = source.where(F.col("key").isNotNull()).groupBy("key").agg(first.alias("_origin"))
    delivered = sink.where(F.col("key").isNotNull()).groupBy("key", F.col("topic").alias("sink_topic"), "partition")
    deliveries = delivered.agg(F.min("offset").alias("offset")).join(origin, "key").select(
        "sink_topic",
        "partition",
        "offset",
        F.col("_origin.topic").alias("_topic"),
        F.col("_origin.partition").alias("_partition"),
        F.col("_origin.offset").alias("_sent"),
    )
    scanned = prior_max(deliveries, ["sink_topic", "partition", "_topic", "_partition"], chunk, of="_sent")
    behind = F.col("prior_max") - F.col("_sent")
    return scanned.groupBy("sink_topic").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(behind > 0, 1)).alias("overtaken"),
        F.coalesce(F.max(F.when(behind > 0, behind)), F.lit(0)).cast("long").alias("max_behind"),
    )


def inflight(source: DataFrame, sink: DataFrame) -> DataFrame:
    """Per sink topic and minute in which a message was written or arrived:
    the most messages in flight at one instant (``peak``), and those still in
    flight when the minute ends (``left_over``).

    A message is in flight from its key's first source row until just before
    the key's first arrival on the sink topic.  Lost messages, null keys and
    arrivals not after the first source row do not count.
    """
    written = source.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("timestamp").alias("_written"))
    arrived = sink.where(F.col("key").isNotNull()).groupBy("key", F.col("topic").alias("sink_topic"))
    flights = arrived.agg(F.min("timestamp").alias("_arrived")).join(written, "key").where("_written < _arrived")
    change = F.explode(F.array(F.struct(F.col("_written").alias("at"), F.lit(1).alias("n")), F.struct(F.col("_arrived").alias("at"), F.lit(-1).alias("n"))))
    changes = flights.select("sink_topic", change.alias("c")).groupBy("sink_topic", F.col("c.at").alias("at")).agg(F.sum("c.n").alias("n"))
    changes = changes.withColumn("minute_start", floor_time("at", MICROS_PER_MINUTE))
    inside = Window.partitionBy("sink_topic", "minute_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    minutes = changes.withColumn("_level", F.sum("n").over(inside)).groupBy("sink_topic", "minute_start").agg(
        F.max("_level").alias("_top"), F.sum("n").alias("_net"), F.min("at").alias("_first")
    )
    # The level that a minute starts with comes from one row per earlier minute.
    before = Window.partitionBy("sink_topic").orderBy("minute_start").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("_carry", F.coalesce(F.sum("_net").over(before), F.lit(0)))
    top = F.when(F.col("_first") > F.col("minute_start"), F.greatest("_top", F.lit(0))).otherwise(F.col("_top"))
    return minutes.select("sink_topic", "minute_start", (F.col("_carry") + top).alias("peak"), (F.col("_carry") + F.col("_net")).alias("left_over"))
