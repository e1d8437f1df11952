"""Message topics.

A topic is an append-only log of keyed messages.  Jobs see it through Spark's
Kafka record schema, read either as a snapshot from the earliest offset or as
a stream.  ``fmt="kafka"`` reads and writes a broker through Spark's Kafka
connector (``options`` carry the bootstrap servers); any file format, by
default Parquet, reads and writes a folder holding the same record schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

# Spark's Kafka record schema; the same columns in the same order.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def _kafka_reader(reader, topic: str | None, options: Mapping[str, str] | None):
    reader = reader.format("kafka").option("startingOffsets", "earliest")
    if topic is not None:
        reader = reader.option("subscribePattern" if "*" in topic else "subscribe", topic)
    return reader.options(**dict(options or {}))


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    topic: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Snapshot of a topic from the earliest offset to its current end."""
    if fmt == "kafka":
        df = _kafka_reader(spark.read, topic, options).option("endingOffsets", "latest").load()
    else:
        df = spark.read.format(fmt).schema(TOPIC_SCHEMA).options(**dict(options or {})).load(path)
        if topic is not None:
            df = df.filter(F.col("topic") == topic)
    return df.select(*TOPIC_SCHEMA.fieldNames())


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    topic: str | None = None,
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as a stream: its backlog first, then new messages.

    With a file folder each new file is one unit of progress; with Kafka the
    stream starts at the earliest offset and later resumes from its checkpoint.
    """
    if fmt == "kafka":
        df = _kafka_reader(spark.readStream, topic, options).load()
    else:
        reader = spark.readStream.format(fmt).schema(TOPIC_SCHEMA).options(**dict(options or {}))
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.load(path)
        if topic is not None:
            df = df.filter(F.col("topic") == topic)
    return df.select(*TOPIC_SCHEMA.fieldNames())


def message_frame(df: DataFrame, topic: str | None = None) -> DataFrame:
    """Shape (key, value[, topic]) rows for publishing.  The transport adds
    partition, offset and timestamp; a file-backed topic stamps the write time."""
    cols = [F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    elif "topic" in df.columns:
        cols.append(F.col("topic"))
    return df.select(*cols)


def file_topic_files(path: str) -> str:
    """Glob matching every message file of a file-backed topic folder."""
    return f"{path.rstrip('/')}/batch-*/*.parquet"


def read_topic_folder(spark: SparkSession, path: str, extra: str = "") -> DataFrame:
    """Snapshot of a file-backed topic folder that streams may be writing to; it may still be empty.

    ``extra`` names further columns of its files, such as ``"due_ms double"``."""
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in TOPIC_SCHEMA.fields] + ([extra] if extra else []))
    return spark.read.schema(schema).option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true").parquet(path)


def _publish_batch(path: str, fmt: str):
    """foreachBatch callback that appends one micro-batch to a file-backed topic.

    Each batch lands in its own sub-folder, overwritten when the batch is
    replayed after a failure, so a snapshot holds every message once.  A stream
    that already read the folder sees a replayed batch as new messages.
    partition is the Spark partition that wrote the row, offset increases
    within it across batches, and the timestamp is the write time.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        records = batch.select(
            "key",
            "value",
            "topic",
            F.spark_partition_id().alias("partition"),
            (F.lit(batch_id).cast("long") * F.lit(1 << 33) + index).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(1).alias("timestampType"),
        )
        records.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch-{batch_id:012d}")

    return publish


def write_topic_stream(
    messages: DataFrame,
    checkpoint: str,
    path: str | None = None,
    fmt: str = "parquet",
    topic: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Writer that publishes a stream of (key, value) messages to a topic.

    Returns the configured writer so the caller picks the trigger and starts
    it.  Read a file-backed topic back with ``file_topic_files(path)``.
    """
    out = message_frame(messages, topic)
    if fmt == "kafka":
        writer = out.writeStream.format("kafka").options(**dict(options or {}))
        if "topic" not in out.columns:
            raise ValueError("name the topic to publish to")
    else:
        if "topic" not in out.columns:
            out = out.withColumn("topic", F.lit(None).cast("string"))
        writer = out.writeStream.foreachBatch(_publish_batch(path, fmt))
    return writer.option("checkpointLocation", checkpoint).outputMode("append")
