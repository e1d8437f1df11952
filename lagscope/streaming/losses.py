"""Loss alarm that judges each source message once, when its deadline has passed.

A message can be judged as soon as the watermark has passed its deadline: by
then every arrival that could answer it is there.  So the alarm keeps the rows
of both topics from one deadline before the watermark on, in a folder per
micro-batch that is overwritten if the batch is replayed, and each batch joins
them with its new rows as tables.  Unlike the state of a stream join, a table
may be larger than the memory of executors, as when a long history is replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lagscope.sources.storage import subfolders
from lagscope.streaming.live import undelivered

LOSS_SCHEMA = "topic STRING, partition INT, offset BIGINT, key STRING, timestamp TIMESTAMP"
_WAITING_SCHEMA = "side STRING, key BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def _sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where("side = 'source'").drop("side"), rows.where("side = 'sink'").drop("side")


def _watermark(rows: DataFrame, delay_us: int) -> int | None:
    """Microseconds that both topics have passed, ``delay_us`` behind their latest rows; None before both have rows."""
    latest = [r.at for r in rows.groupBy("side").agg(F.max(F.unix_micros("timestamp")).alias("at")).collect()]
    return min(latest) - delay_us if len(latest) == 2 else None


def _judge(path: str, max_latency_seconds: int, watermark_seconds: int):
    """foreachBatch callback writing the losses that are certain now and the rows that wait."""
    bound, delay = int(max_latency_seconds) * 1_000_000, int(watermark_seconds) * 1_000_000

    def judge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch
        if epoch_id:
            waiting = _read_waiting(spark, f"{path}/waiting/batch-{epoch_id - 1:012d}")
            before = _watermark(waiting, delay)
            if before is not None:  # a message whose deadline had passed comes too late: its arrivals may be gone
                rows = rows.where((F.col("side") == "sink") | _at_or_after(before - bound))
            rows = waiting.unionByName(rows)
        mark = _watermark(rows, delay)
        due = F.lit(False) if mark is None else ~_at_or_after(mark - bound)
        source, sink = _sides(rows)
        undelivered(source.where(due), sink, max_latency_seconds, None).write.mode("overwrite").parquet(f"{path}/losses/batch-{epoch_id:012d}")
        rows.where(~due).write.mode("overwrite").parquet(f"{path}/waiting/batch-{epoch_id:012d}")

    return judge


def _at_or_after(micros: int) -> Column:
    return F.unix_micros("timestamp") >= F.lit(micros)


def _read_waiting(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_WAITING_SCHEMA).parquet(path)


def losses_writer(
    source: DataFrame, sink: DataFrame, checkpoint: str, path: str, max_latency_seconds: int = 60, watermark_seconds: int = 10
) -> DataStreamWriter:
    """Source messages with a key for which no sink message of that key came 0 to
    ``max_latency_seconds`` later, under ``path``."""
    columns = ["key", "topic", "partition", "offset", "timestamp"]
    both = source.select(F.lit("source").alias("side"), *columns).unionByName(sink.select(F.lit("sink").alias("side"), *columns))
    return both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_judge(path.rstrip("/"), max_latency_seconds, watermark_seconds))


def read_losses(spark: SparkSession, path: str) -> DataFrame:
    """Every loss that the alarm has reported."""
    batches = [f"{path}/losses/{name}" for name in subfolders(spark, f"{path}/losses")]
    return spark.read.schema(LOSS_SCHEMA).parquet(*batches) if batches else spark.createDataFrame([], LOSS_SCHEMA)


def read_waiting(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The source and sink messages that a stopped alarm keeps, because deadlines of theirs are still open."""
    batches = subfolders(spark, f"{path}/waiting")
    return _sides(_read_waiting(spark, f"{path}/waiting/{batches[-1]}") if batches else spark.createDataFrame([], _WAITING_SCHEMA))
