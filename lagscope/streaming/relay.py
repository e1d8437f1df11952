"""The pipeline under test: topic -> append-only table -> topic.

``ingest`` keeps the message key as bytes and the payload as text and drops
the transport metadata; ``publish`` turns every committed table row back into
a message.  Each is an independent query with its own checkpoint, chained
only through the table, exactly like the relay being measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from lagscope.sources.topics import write_topic_stream

RELAY_SCHEMA = T.StructType([T.StructField("id", T.BinaryType()), T.StructField("value", T.StringType())])


def message_to_row(messages: DataFrame) -> DataFrame:
    """Envelope to relay row: key stays bytes, payload becomes text."""
    return messages.select(F.col("key").alias("id"), F.col("value").cast("string").alias("value"))


def row_to_message(rows: DataFrame) -> DataFrame:
    """Relay row to message: id becomes the key, text stays the payload."""
    return rows.select(F.col("id").alias("key"), F.col("value"))


def ingest_writer(
    messages: DataFrame, checkpoint: str, table_path: str, fmt: str = "parquet", output_partitions: int | None = None
) -> DataStreamWriter:
    """Append every micro-batch of a topic stream to the relay table.

    The file sink commits each batch in its metadata log, so a batch
    replayed after a failure is not stored twice.  ``output_partitions``
    caps the files each batch adds.
    """
    rows = message_to_row(messages)
    if output_partitions is not None:
        rows = rows.coalesce(output_partitions)
    return (
        rows.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )


def start_ingest_table(
    messages: DataFrame, checkpoint: str, table_name: str, table_path: str | None = None, fmt: str = "parquet", trigger: dict | None = None
):
    """Append a topic stream to a catalog table, creating it if absent."""
    writer = message_to_row(messages).writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if table_path is not None:
        writer = writer.option("path", table_path)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.toTable(table_name)


def read_table_stream(spark: SparkSession, table_path: str | None = None, table_name: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The relay table as a stream of its commits, from the first one."""
    if table_name is not None:
        return spark.readStream.table(table_name)
    return spark.readStream.format(fmt).schema(RELAY_SCHEMA).load(table_path)


def publish_writer(
    rows: DataFrame, checkpoint: str, topic_path: str | None = None, fmt: str = "parquet", topic: str | None = None, options=None
) -> DataStreamWriter:
    """Publish every new relay-table row as a message to the sink topic."""
    return write_topic_stream(row_to_message(rows), checkpoint, path=topic_path, fmt=fmt, topic=topic, options=options)
