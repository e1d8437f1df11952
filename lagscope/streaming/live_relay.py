"""The relay under test, run live over topic folders, with a record of its load.

``LiveRelay`` runs its two streams, topic to table and table to topic, and can
break them off and start them again.  Table rows carry the start of the
micro-batch that committed them; with the modification times of its files that
tells when the commit was complete.  ``LoadRecord`` keeps a table of how far
each stream is behind its input.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lagscope.sources.storage import make_folder
from lagscope.sources.topics import TOPIC_SCHEMA, file_topic_files, read_topic_folder, read_topic_stream
from lagscope.streaming import relay
from lagscope.streaming.replay import finished

TABLE_SCHEMA = "id binary, value string, batch_start timestamp"


class LiveRelay:
    """Streams, topics and table of one relay under the folder ``base``.

    ``source_files`` names the source topic's files if a file sink writes them.
    ``max_files`` limits what the relay takes in at once."""

    def __init__(
        self, spark: SparkSession, base: str, sink_topic: str = "lagscope.relay.out", trigger: str = "1 second",
        source_files: str | None = None, max_files: int | None = None,
    ):
        self.spark, self.base, self.sink_topic, self.trigger, self.max_files = spark, base, sink_topic, trigger, max_files
        self.source_path, self.table_path, self.sink_path = (f"{base}/{name}" for name in ("source", "table", "sink"))
        self.source_files = source_files or file_topic_files(self.source_path)
        self.streams: dict[str, StreamingQuery] = {}
        for path in (self.source_path, self.table_path, self.sink_path):
            make_folder(spark, path)

    def start(self) -> None:
        """Start both streams, from their checkpoints if they ran before."""
        messages = read_topic_stream(self.spark, self.source_files, max_files_per_trigger=self.max_files)
        rows = relay.message_to_row(messages).withColumn("batch_start", F.current_timestamp())
        ingest = rows.writeStream.format("parquet").option("path", self.table_path).option("checkpointLocation", f"{self.base}/ingest")
        publish = relay.publish_writer(relay.read_table_stream(self.spark, self.table_path), f"{self.base}/publish", topic_path=self.sink_path, topic=self.sink_topic)
        self.streams = {"ingest": ingest.trigger(processingTime=self.trigger).start(), "publish": publish.trigger(processingTime=self.trigger).start()}

    def check(self) -> None:
        for name, query in self.streams.items():
            if query.exception() is not None:
                raise RuntimeError(f"{name} failed: {query.exception()}")

    def catch_up(self) -> None:
        """Wait until as many messages have arrived as the source topic holds now, while more are published."""
        published = self.published().count()
        while self.delivered().count() < published:
            self.check()
            time.sleep(0.2)

    def drain(self) -> None:
        """Wait until every message has reached the sink topic, after the last one was published."""
        for query in self.streams.values():
            query.processAllAvailable()
        self.check()

    def stop(self) -> None:
        for query in self.streams.values():
            query.stop()

    def break_off(self, timeout_s: float = 10.0) -> dt.datetime:
        """Stop both streams without letting their batches end, if possible in the middle of one; tells when."""
        deadline = time.monotonic() + timeout_s
        while time.monotonic() < deadline and not any(q.status["isTriggerActive"] for q in self.streams.values()):
            time.sleep(0.02)
        begun = dt.datetime.now(dt.timezone.utc)
        self.stop()
        return begun

    def published(self) -> DataFrame:
        return read_topic_folder(self.spark, self.source_path)

    def delivered(self) -> DataFrame:
        return read_topic_folder(self.spark, self.sink_path)

    def committed(self) -> DataFrame:
        """(key, table_ts) of all table rows; rows committed together share the time at which their last file was complete."""
        rows = self.spark.read.schema(TABLE_SCHEMA).parquet(self.table_path)
        rows = rows.select(F.col("id").alias("key"), "batch_start", F.col("_metadata.file_modification_time").alias("written"))
        commits = rows.groupBy("batch_start").agg(F.max("written").alias("table_ts"))
        return rows.join(commits, "batch_start").select("key", "table_ts")


def hop_latencies(live: LiveRelay) -> DataFrame:
    """Per key, the first times at the source topic, in the table and at the sink topic, and the two hops in whole ms."""
    first = [
        rows.where("key is not null").groupBy("key").agg(F.min(column).alias(name))
        for rows, column, name in (
            (live.published(), "timestamp", "source_ts"), (live.committed(), "table_ts", "table_ts"), (live.delivered(), "timestamp", "sink_ts"),
        )
    ]

    def between(start: str, end: str) -> Column:
        return F.expr(f"(unix_micros({end}) - unix_micros({start})) div 1000")

    return first[0].join(first[1], "key").join(first[2], "key").select(
        "key", "source_ts", "table_ts", "sink_ts", between("source_ts", "table_ts").alias("to_table_ms"), between("table_ts", "sink_ts").alias("to_topic_ms")
    )


LOAD_SCHEMA = "stream string, batch_id long, ended_at timestamp, rows long, offered long"


class LoadRecord:
    """A table of every micro-batch of some streams and of what their inputs held when it ended.

    ``inputs`` names for each stream the files of its input.  ``record`` is to
    be called every few seconds while the streams run; it adds the batches that
    ended since.  A batch already in the table is not added again.
    """

    def __init__(self, spark: SparkSession, path: str, inputs: dict[str, str]):
        self.spark, self.path, self.inputs = spark, path, inputs
        self.last = {row.stream: row.last for row in self.batches().groupBy("stream").agg(F.max("batch_id").alias("last")).collect()}

    def record(self, streams: dict[str, StreamingQuery]) -> None:
        ended = []
        for name, query in streams.items():
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId > self.last.get(name, -1):
                    begun = dt.datetime.fromisoformat(progress.timestamp.replace("Z", "+00:00"))
                    ended.append((name, progress.batchId, begun + dt.timedelta(milliseconds=progress.durationMs["triggerExecution"]), progress.numInputRows))
                    self.last[name] = progress.batchId
        if not ended:
            return
        batches = self.spark.createDataFrame(ended, "stream string, batch_id long, ended_at timestamp, rows long")
        offered = None
        for name in {row[0] for row in ended}:
            # Counting rows by file reads no columns.
            files = self.spark.read.schema(TOPIC_SCHEMA).parquet(self.inputs[name]).groupBy(F.col("_metadata.file_modification_time").alias("written")).agg(F.count(F.lit(1)).alias("n"))
            own = batches.where(F.col("stream") == name).join(files, F.col("written") <= F.col("ended_at"), "left")
            offered = own if offered is None else offered.union(own)
        counted = offered.groupBy("stream", "batch_id", "ended_at", "rows").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("offered"))
        counted.coalesce(1).write.mode("append").parquet(self.path)

    def batches(self) -> DataFrame:
        """stream, batch_id, ended_at, rows, done, offered, backlog; can be read while the streams run."""
        make_folder(self.spark, self.path)
        so_far = Window.partitionBy("stream").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
        stored = self.spark.read.schema(LOAD_SCHEMA).parquet(self.path).dropDuplicates(["stream", "batch_id"])
        summed = stored.withColumn("done", F.sum("rows").over(so_far))
        return summed.select("stream", "batch_id", "ended_at", "rows", "done", "offered", (F.col("offered") - F.col("done")).alias("backlog"))


def backlog_growth(batches: DataFrame) -> dict[str, float | None]:
    """By how many messages a second each stream's backlog grew while its input did; None with less than three batches."""
    last = F.max("offered").over(Window.partitionBy("stream"))
    busy = batches.withColumn("_last", last).where(F.col("offered") < F.col("_last"))
    seconds = F.unix_micros("ended_at") / F.lit(1e6)
    grown = busy.groupBy("stream").agg(F.when(F.count("stream") >= 3, F.regr_slope("backlog", seconds)).alias("growth"))
    return {row.stream: row.growth for row in grown.collect()}


def watch(live: LiveRelay, load: LoadRecord, producer: StreamingQuery, last_tick: int, pause_s: float = 1.0) -> None:
    """Record the load of a relay until the producer is through, then until everything has been carried."""
    while not finished(producer, last_tick):
        live.check()
        load.record(live.streams)
        time.sleep(pause_s)
    producer.stop()
    live.drain()
    load.record(live.streams)
