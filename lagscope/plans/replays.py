"""Live jobs that publish the recorded source topics again, alone or through the relay under test."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lagscope.plans.tables import source_topic
from lagscope.sources.storage import exists, make_folder, new_work_dir
from lagscope.sources.topics import file_topic_files, read_topic_folder
from lagscope.streaming.live_relay import LiveRelay, LoadRecord, hop_latencies, watch
from lagscope.streaming.replay import even_rhythm, finish_replay, recorded_rhythm, replay_writer, ticks, write_schedule

OUTAGE_SCHEMA = "outage int, began_at timestamp, resumed_at timestamp, caught_up_at timestamp"


def job_replay_trace(spark: SparkSession, tables_dir: str, seconds: float = 60, work_dir: str | None = None) -> DataFrame:
    """Recorded traffic published again in the rhythm of its timestamps, the
    whole recorded span scaled to ``seconds``.  Each topic goes to one of its
    own, named ``replay.<topic>``, in the folder ``<work_dir>/topic``.  After a
    stop, the same ``work_dir`` continues with what is left.

    One row per message: its recorded position, key, payload and ``due_ms``."""
    base = work_dir or new_work_dir(spark, "replay")
    make_folder(spark, f"{base}/topic")
    if not exists(spark, f"{base}/schedule/_SUCCESS"):
        write_schedule(recorded_rhythm(source_topic(spark, tables_dir), seconds), f"{base}/schedule")
    named = F.concat(F.lit("replay."), F.col("topic"))
    finish_replay(replay_writer(spark, f"{base}/schedule", f"{base}/topic", f"{base}/checkpoint", named).start(), ticks(seconds))
    sent = read_topic_folder(spark, f"{base}/topic", "due_ms double")
    return sent.select(F.substring("topic", len("replay.") + 1, 1 << 30).alias("topic"), "partition", "offset", "key", "value", "due_ms")


def _publish_evenly(spark: SparkSession, tables_dir: str, live: LiveRelay, seconds: float) -> StreamingQuery:
    """Start publishing every recorded message to the relay's source topic, spread evenly over ``seconds``."""
    write_schedule(even_rhythm(source_topic(spark, tables_dir), seconds), f"{live.base}/schedule")
    return replay_writer(spark, f"{live.base}/schedule", live.source_path, f"{live.base}/produce", F.lit("lagscope.relay.in")).start()


def job_hop_latency(spark: SparkSession, tables_dir: str, seconds: float = 10) -> DataFrame:
    """Each message's latency through the live relay, split into its hops:
    topic to table and table to topic.  One row per key, null keys left out."""
    live = LiveRelay(spark, new_work_dir(spark, "hops"))
    producer = _publish_evenly(spark, tables_dir, live, seconds)
    try:
        live.start()
        finish_replay(producer, ticks(seconds))
        live.drain()
    finally:
        producer.stop()
        live.stop()
    return hop_latencies(live)


def job_watch_load(spark: SparkSession, tables_dir: str, seconds: float = 60, work_dir: str | None = None) -> DataFrame:
    """How far each stream of the live relay is behind its input after every
    micro-batch.  The table grows in ``<work_dir>/load`` during the run."""
    live = LiveRelay(spark, work_dir or new_work_dir(spark, "load"))
    load = LoadRecord(spark, f"{live.base}/load", {"ingest": file_topic_files(live.source_path), "publish": live.table_path})
    producer = _publish_evenly(spark, tables_dir, live, seconds)
    try:
        live.start()
        watch(live, load, producer, ticks(seconds))
    finally:
        producer.stop()
        live.stop()
    return load.batches()


def job_recovery_drill(spark: SparkSession, tables_dir: str, seconds: float = 60, outages: int = 3, work_dir: str | None = None) -> DataFrame:
    """Messages published and arrived per key and payload, after the relay was
    broken off ``outages`` times in the middle of its work.

    The table ``<work_dir>/outages`` tells when each outage began, when the
    relay ran again and when it had carried what had piled up."""
    live = LiveRelay(spark, work_dir or new_work_dir(spark, "recovery"))
    producer = _publish_evenly(spark, tables_dir, live, seconds)
    times = []
    try:
        live.start()
        begun = time.monotonic()
        for outage in range(outages):
            while time.monotonic() - begun < seconds * (outage + 1) / (outages + 1):
                live.check()
                time.sleep(0.1)
            stopped = live.break_off()
            live.start()
            resumed = dt.datetime.now(dt.timezone.utc)
            live.catch_up()
            times.append((outage, stopped, resumed, dt.datetime.now(dt.timezone.utc)))
        finish_replay(producer, ticks(seconds))
        live.drain()
    finally:
        producer.stop()
        live.stop()
    spark.createDataFrame(times, OUTAGE_SCHEMA).coalesce(1).write.parquet(f"{live.base}/outages")

    one, none = F.lit(1).alias("published"), F.lit(0).alias("published")
    both = source_topic(spark, tables_dir).select("key", "value", one, F.lit(0).alias("arrived")).union(live.delivered().select("key", "value", none, F.lit(1)))
    return both.groupBy("key", "value").agg(F.sum("published").alias("published"), F.sum("arrived").alias("arrived"))
