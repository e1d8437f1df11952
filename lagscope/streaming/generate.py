"""The load producer: publish a run's workload as a rate-limited stream.

Every micro-batch holds one second of a run's messages, and one batch starts
each second, so a run never exceeds its rate: a slow or restarted producer
goes on with the next id instead of catching up.  A run ends after its rows or
its seconds, whichever comes first.  With a ``speed`` above 1 a batch holds
that many seconds, for runs that take hours.
The generator columns are the same hash-based draws as the batch generator, so
a stream and a batch of one run hold the same messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.operators import workload as W
from lagscope.sources.topics import write_topic_stream
from lagscope.streaming.replay import finish_replay


def run_length(run: dict) -> int:
    """The number of messages of a run."""
    return min(int(run["rows"]), int(run["rows_per_second"]) * int(run["seconds"]))


def workload_stream(spark: SparkSession, run: dict, seed: int = 7, speed: int = 1) -> DataFrame:
    """(run_id, id, key, value) messages of one run as a stream.

    Also carries the topic record positions a broker would assign: the
    producer partition is id mod partitions and the offset counts that
    partition's messages, so the stream can go straight to a file sink."""
    rate = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", int(run["rows_per_second"]) * speed)
        .option("numPartitions", int(run["partitions"]))
        .load()
    )
    values = F.array(*[F.lit(v) for v in run["code2_values"]]).cast("array<string>")
    row_id = F.col("value").cast("long")
    run_id = F.lit(int(run["run_id"])).cast("long")
    c1 = W.code1(seed, run_id, row_id, F.lit(int(run["code1_min"])), F.lit(int(run["code1_max"])))
    c2 = W.code2(seed, run_id, row_id, values, F.lit(float(run["null_fraction"])))
    msg = W.encode_message(F.lit(run.get("key_prefix")).cast("string"), row_id, c1, c2)
    parts = F.lit(max(int(run["partitions"]), 1)).cast("long")
    return rate.where(row_id < F.lit(run_length(run))).select(
        run_id.alias("run_id"),
        row_id.alias("id"),
        msg["key"].alias("key"),
        msg["value"].alias("value"),
        F.pmod(row_id, parts).cast("int").alias("partition"),
        F.call_function("div", row_id, parts).alias("offset"),
    )


def topic_records(workload: DataFrame, topic: str | Column) -> DataFrame:
    """Producer messages in the topic record schema, stamped with the write
    time of their micro-batch, and with their run and id behind it."""
    return workload.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        (F.lit(topic) if isinstance(topic, str) else topic).alias("topic"),
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "run_id",
        "id",
    )


def producer_writer(spark: SparkSession, runs: list[dict], checkpoint: str, topic_path: str, seed: int = 7, speed: int = 1):
    """One streaming query publishing every run to its source topic (a file
    folder with the topic record schema).  Each run is its own rate source,
    so each keeps its rate; the file sink commits every batch exactly once."""
    streams = [topic_records(workload_stream(spark, run, seed, speed), str(run["source_topic"])) for run in runs]
    union = reduce(DataFrame.unionByName, streams)
    return (
        union.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", topic_path)
        .trigger(processingTime="1 second")
    )


def last_batch(runs: list[dict], speed: int = 1) -> int:
    """The batch of a producer that holds the last message of its longest run."""
    return max(-(-run_length(run) // max(int(run["rows_per_second"]) * speed, 1)) for run in runs) - 1


def publish_runs(
    spark: SparkSession,
    runs: list[dict],
    checkpoint: str,
    topic_path: str | None = None,
    fmt: str = "parquet",
    options=None,
    seed: int = 7,
    speed: int = 1,
) -> None:
    """Publish runs side by side, each to its source topic at its rate, up to
    their last ids.  After a stop, the same checkpoint continues with the next ids."""
    if fmt == "kafka":
        streams = [workload_stream(spark, run, seed, speed).select("key", "value", F.lit(run["source_topic"]).alias("topic")) for run in runs]
        writer = write_topic_stream(reduce(DataFrame.union, streams), checkpoint, fmt=fmt, options=options).trigger(processingTime="1 second")
    else:
        writer = producer_writer(spark, runs, checkpoint, topic_path, seed, speed)
    finish_replay(writer.start(), last_batch(runs, speed))
