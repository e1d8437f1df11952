"""Publish stored messages again, each when it is due.

The producer runs by a logical clock: one micro-batch is one tick, and one
tick passes per trigger interval.  The clock stands in the checkpoint, so a
restarted producer goes on with the next tick and keeps the remaining spacing;
a pause or a slow batch delays what follows instead of bunching it.  A message
goes out with the first tick that surely starts after its due time, and a tick
that is repeated after a failure replaces its own messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lagscope.sources.storage import exists
from lagscope.sources.topics import TOPIC_SCHEMA, read_topic_folder

TICK_MS = 1000


def recorded_rhythm(messages: DataFrame, seconds: float) -> DataFrame:
    """Adds ``due_ms``: the messages' timestamps, with their whole span scaled to ``seconds``."""
    at = F.unix_micros("timestamp")
    first, last = messages.agg(F.min(at), F.max(at)).first()
    if first == last:
        return messages.withColumn("due_ms", F.lit(0.0))
    return messages.withColumn("due_ms", F.lit(1000.0 * seconds) * (at - F.lit(first)) / F.lit(last - first))


def even_rhythm(messages: DataFrame, seconds: float) -> DataFrame:
    """Adds ``due_ms``: messages spread evenly over ``seconds`` by a hash of their position."""
    place = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(1_000_000))
    return messages.withColumn("due_ms", place * F.lit(seconds / 1000))


def write_schedule(messages: DataFrame, path: str, tick_ms: int = TICK_MS) -> None:
    """Store topic records with their ``due_ms``, one folder per tick."""
    # The first ticks may start less than an interval apart, hence one more.
    tick = (F.ceil(F.col("due_ms") / tick_ms) + 1).cast("int")
    messages.select(*TOPIC_SCHEMA.fieldNames(), "due_ms", tick.alias("tick")).hint("rebalance", "tick").write.mode("overwrite").partitionBy("tick").parquet(path)


def ticks(seconds: float, tick_ms: int = TICK_MS) -> int:
    """The last tick of a schedule of ``seconds``."""
    return int(-(-1000 * seconds // tick_ms)) + 1


def replay_writer(
    spark: SparkSession, schedule: str, topic_path: str, checkpoint: str, topic: Column | None = None, tick_ms: int = TICK_MS
) -> DataStreamWriter:
    """Writer that publishes a schedule to a file-backed topic folder.

    Records keep key, payload, partition and offset, carry the time at which
    they are written, and go to ``topic`` (by default their own)."""
    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()

    def publish(batch: DataFrame, tick: int) -> None:
        if not exists(spark, f"{schedule}/tick={tick}"):
            return  # nothing is due, or the last tick has passed
        due = read_topic_folder(batch.sparkSession, f"{schedule}/tick={tick}", "due_ms double")
        records = due.select(
            "key", "value", (F.col("topic") if topic is None else topic).alias("topic"), "partition", "offset",
            F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"), "due_ms",
        )
        records.write.mode("overwrite").parquet(f"{topic_path}/batch-{tick:012d}")

    return clock.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(processingTime=f"{tick_ms} milliseconds")


def finished(query: StreamingQuery, last_tick: int) -> bool:
    """Whether a replay has published its last tick; raises what made it fail."""
    if query.exception() is not None:
        raise RuntimeError(f"replay failed: {query.exception()}")
    progress = query.lastProgress
    return progress is not None and progress.batchId >= last_tick


def finish_replay(query: StreamingQuery, last_tick: int) -> None:
    """Wait until a replay has published its last tick, then stop it."""
    try:
        while not finished(query, last_tick):
            query.awaitTermination(0.2)
    finally:
        query.stop()
