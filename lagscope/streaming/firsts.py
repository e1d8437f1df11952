"""First arrivals and first deliveries as native streaming aggregates.

Per key, a streaming aggregate in update mode keeps the earliest row (or
the earliest time at each end) together with the first and the last batch
timestamp in which the key was seen; ``current_timestamp`` is fixed per
micro-batch and recorded in the offset log, so a replayed batch sees the same
value (it is projected into a column first, as aggregate arguments must be
deterministic).  A key appears in a batch's update output only if that batch touched
it, and it is new in that batch exactly when its first-seen time equals the
batch's own time.  The callback writes those rows to a folder named after the
batch id and its timestamp, overwritten on replay, so nothing is emitted
twice.  If two batches ever carry the same millisecond, the candidates are
also checked against the rows the earlier batch with that time emitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lagscope.functions.columns import key_text, latency_ms


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return [] if found is None else [str(s.getPath().toString()) for s in found]


def _emit_new(path: str, keys: list[str], project, completed: Column):
    """foreachBatch callback writing the rows ``completed`` marks as new."""

    def emit(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        ts = batch.agg(F.max("_last_seen")).first()[0]
        if ts is None:
            return
        ms = int(ts.timestamp() * 1000)
        rows = project(batch.where(completed))
        for earlier in _glob(spark, f"{path.rstrip('/')}/batch-*-{ms}"):
            if not earlier.rstrip("/").endswith(f"batch-{epoch_id:012d}-{ms}"):
                rows = rows.join(spark.read.parquet(earlier).select(*keys), keys, "left_anti")
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch-{epoch_id:012d}-{ms}")

    return emit


def _seen() -> list[Column]:
    now = F.col("_now")
    return [F.min(now).alias("_first_seen"), F.max(now).alias("_last_seen")]


def arrival_rows(rows: DataFrame) -> DataFrame:
    """Output rows of the first-arrival aggregate."""
    return rows.select(
        "topic",
        key_text("key").alias("key"),
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        F.col("_first.timestamp").alias("timestamp"),
    )


def new_arrivals(path: str):
    """foreachBatch callback emitting the (topic, key) groups first seen in
    the batch."""
    return _emit_new(path, ["topic", "key"], arrival_rows, F.col("_first_seen") == F.col("_last_seen"))


def first_arrivals_writer(sink: DataFrame, checkpoint: str, path: str) -> DataStreamWriter:
    """First arrival of each (topic, key) of a topic stream: the row with the
    earliest timestamp (then lowest partition, then offset) in the batch where
    the key first appears; never emitted twice.  Output columns: topic, key,
    partition, offset, timestamp."""
    state = (
        sink.where(F.col("key").isNotNull())
        .withColumn("_now", F.current_timestamp())
        .groupBy("topic", "key")
        .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("_first"), *_seen())
    )
    return (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(new_arrivals(path))
    )


def first_deliveries_writer(source: DataFrame, sink: DataFrame, checkpoint: str, path: str) -> DataStreamWriter:
    """Per key: first source write against first sink arrival, emitted once,
    in the batch where both ends have been seen.  Output columns: key,
    first_source_ts, first_sink_ts, latency."""
    rows = source.select("key", F.lit(True).alias("_src"), "timestamp").unionByName(
        sink.select("key", F.lit(False).alias("_src"), "timestamp")
    )
    now = F.col("_now")
    state = (
        rows.where(F.col("key").isNotNull())
        .withColumn("_now", F.current_timestamp())
        .groupBy("key")
        .agg(
            F.min(F.when(F.col("_src"), F.col("timestamp"))).alias("first_source_ts"),
            F.min(F.when(~F.col("_src"), F.col("timestamp"))).alias("first_sink_ts"),
            F.min(F.when(F.col("_src"), now)).alias("_src_seen"),
            F.min(F.when(~F.col("_src"), now)).alias("_snk_seen"),
            F.max(now).alias("_last_seen"),
        )
    )

    def project(done: DataFrame) -> DataFrame:
        return done.select(
            key_text("key").alias("key"),
            "first_source_ts",
            "first_sink_ts",
            latency_ms("first_source_ts", "first_sink_ts").alias("latency"),
        )

    both = F.col("_src_seen").isNotNull() & F.col("_snk_seen").isNotNull()
    completed = both & (F.greatest(F.col("_src_seen"), F.col("_snk_seen")) == F.col("_last_seen"))
    return (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_emit_new(path, ["key"], project, completed))
    )


def read_emitted(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything the writer emitted so far."""
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/batch-*")


FIRST_ARRIVAL_SCHEMA = "topic STRING, key STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
FIRST_DELIVERY_SCHEMA = "key STRING, first_source_ts TIMESTAMP, first_sink_ts TIMESTAMP, latency BIGINT"
