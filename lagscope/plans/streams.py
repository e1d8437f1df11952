"""Streaming jobs run over a bounded replay of the topic tables.

Each function replays the tables as file streams (each read whole in one
micro-batch), runs the live job to completion with ``availableNow`` and
returns the written result as a DataFrame.  ``work_dir`` holds a job's
checkpoint and output: calling a job again with the same folder resumes it
with the rows that are new.  Without one it starts in a fresh folder.  Windows and state the watermark has not closed when
the replay ends are finished from the operator's batch twin.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagscope.operators.matching import DEFAULT_SKEW, bounded_pairs
from lagscope.operators.skew import SkewPolicy, find_hot_keys
from lagscope.plans.tables import stream_files, table_path
from lagscope.sources import jdbc, store
from lagscope.sources.dashboard import Dashboard
from lagscope.sources.storage import exists, new_work_dir
from lagscope.sources.topics import file_topic_files, read_topic, read_topic_stream
from lagscope.streaming import firsts, live, losses, monitor, relay, upsert
from lagscope.streaming.runner import final_watermark, run_available, setting, state_on_disk
from lagscope.streaming.waiting import saved_messages, waiting_messages

MERGE_SESSIONS_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
PIECE_BYTES, SESSION_PIECE = "spark.sql.files.maxPartitionBytes", str(8 << 20)
HOT_KEY_SCHEMA = "key binary, source_salts int, sink_salts int"


def _streams(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_topic_stream(spark, stream_files(tables_dir, "source_topic")),
        read_topic_stream(spark, stream_files(tables_dir, "sink_topic")),
    )


def _snapshots(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_topic(spark, table_path(tables_dir, "source_topic")), read_topic(spark, table_path(tables_dir, "sink_topic"))


def history_hot_keys(spark: SparkSession, tables_dir: str, policy: SkewPolicy = DEFAULT_SKEW) -> dict[bytes, tuple[int, int]]:
    """Hot keys of the topics' history with their (source, sink) salt counts,
    found by the batch detection (bounded sample, at most ``2 / hot_share``
    keys).  A stream join that uses them must keep them for the life of its
    checkpoint."""
    src, snk = _snapshots(spark, tables_dir)
    hot_src = find_hot_keys(src.where(F.col("key").isNotNull()).select(F.col("key").alias("_k")), "_k", policy)
    hot_snk = find_hot_keys(snk.where(F.col("key").isNotNull()).select(F.col("key").alias("_k")), "_k", policy)
    return {k: (hot_src.get(k, 1), hot_snk.get(k, 1)) for k in set(hot_src) | set(hot_snk)}


def _kept_hot_keys(spark: SparkSession, tables_dir: str, base: str) -> dict[bytes, tuple[int, int]]:
    """The hot keys that the checkpoint under ``base`` was started with, found now if it is new."""
    path = f"{base}/hot-keys"
    if not exists(spark, f"{path}/_SUCCESS"):
        found = [(k, *salts) for k, salts in history_hot_keys(spark, tables_dir).items()]
        spark.createDataFrame(found, HOT_KEY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return {bytes(r.key): (r.source_salts, r.sink_salts) for r in spark.read.schema(HOT_KEY_SCHEMA).parquet(path).collect()}


def _to_files(df: DataFrame, base: str):
    writer = df.writeStream.outputMode("append").format("parquet").option("path", f"{base}/out").option(
        "checkpointLocation", f"{base}/checkpoint"
    )
    return writer, f"{base}/out"


def _finish(spark: SparkSession, emitted_path: str, schema: T.StructType, rest: DataFrame, keys: list[str]) -> DataFrame:
    emitted = spark.read.schema(schema).parquet(emitted_path)
    missing = rest.join(emitted.select(*keys), keys, "left_anti")
    return emitted.unionByName(missing)


def match_latency_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream-stream match of both topics without a time limit; keys that
    are hot in the topics' history are spread over several state partitions."""
    base = work_dir or new_work_dir(spark, "match-stream")
    src, snk = _streams(spark, tables_dir)
    out = live.match_stream(src, snk, hot_keys=_kept_hot_keys(spark, tables_dir, base))
    writer, path = _to_files(out, base)
    with state_on_disk(spark):
        run_available(writer)
    return spark.read.schema(out.schema).parquet(path)


def bounded_match_stream(spark: SparkSession, tables_dir: str, max_latency_seconds: int = 60, watermark_seconds: int = 10, work_dir: str | None = None) -> DataFrame:
    """Stream-stream match with watermarks and a 0..max latency bound."""
    base = work_dir or new_work_dir(spark, "bounded-match")
    src, snk = _streams(spark, tables_dir)
    out = live.bounded_match_stream(src, snk, max_latency_seconds, watermark_seconds, _kept_hot_keys(spark, tables_dir, base))
    writer, path = _to_files(out, base)
    with state_on_disk(spark):
        run_available(writer)
    return spark.read.schema(out.schema).parquet(path)


def windowed_latency_stream(spark: SparkSession, tables_dir: str, max_latency_seconds: int = 60, watermark_seconds: int = 10, work_dir: str | None = None) -> DataFrame:
    """Per-minute latency per sink topic over bounded pairs."""
    base = work_dir or new_work_dir(spark, "windowed-latency")
    src, snk = _streams(spark, tables_dir)
    out = live.windowed_latency_stream(src, snk, max_latency_seconds, watermark_seconds, _kept_hot_keys(spark, tables_dir, base))
    writer, path = _to_files(out, base)
    with state_on_disk(spark):
        query = run_available(writer)
    mark = final_watermark(query)
    bsrc, bsnk = _snapshots(spark, tables_dir)
    # After the join the windows' watermark trails the query's by the latency bound.
    slack = 2 * max_latency_seconds + 120
    tail = live.windowed_latency(
        bounded_pairs(live.after(bsrc, "timestamp", mark, slack), live.after(bsnk, "timestamp", mark, slack), max_latency_seconds)
    )
    if mark is not None:
        closed = F.lit(mark) - F.make_dt_interval(secs=F.lit(max_latency_seconds))
        tail = tail.where(F.col("window_start") + F.expr("INTERVAL 1 MINUTE") > closed)
    return _finish(spark, path, out.schema, tail, ["window_start", "sink_topic"])


def throughput_stream(spark: SparkSession, tables_dir: str, watermark_seconds: int = 10, work_dir: str | None = None) -> DataFrame:
    """Messages per minute on every topic, from the two topic streams."""
    src, snk = _streams(spark, tables_dir)
    out = live.throughput(src, snk, watermark_seconds)
    writer, path = _to_files(out, work_dir or new_work_dir(spark, "throughput"))
    query = run_available(writer)
    mark = final_watermark(query)
    bsrc, bsnk = _snapshots(spark, tables_dir)
    tail = live.throughput(live.after(bsrc, "timestamp", mark, 120), live.after(bsnk, "timestamp", mark, 120))
    if mark is not None:
        tail = tail.where(F.col("minute_start") + F.expr("INTERVAL 1 MINUTE") > F.lit(mark))
    return _finish(spark, path, out.schema, tail, ["side", "topic", "minute_start"])


def undelivered_stream(spark: SparkSession, tables_dir: str, max_latency_seconds: int = 60, watermark_seconds: int = 10, work_dir: str | None = None) -> DataFrame:
    """Source messages with no sink arrival of the same key within the bound."""
    path = f"{work_dir or new_work_dir(spark, 'undelivered')}/alarm"
    run_available(losses.losses_writer(*_streams(spark, tables_dir), f"{path}/checkpoint", path, max_latency_seconds, watermark_seconds))
    # No more rows come, so what still waits can be judged too.
    return losses.read_losses(spark, path).unionByName(live.undelivered_batch(*losses.read_waiting(spark, path), max_latency_seconds))


def producer_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 5, watermark_seconds: int = 10, work_dir: str | None = None) -> DataFrame:
    """Bursts of producer activity per source topic."""
    src = read_topic_stream(spark, stream_files(tables_dir, "source_topic"))
    out = live.sessions_stream(src, gap_minutes, watermark_seconds)
    writer, path = _to_files(out, work_dir or new_work_dir(spark, "sessions"))
    # A topic's rows shrink to sessions before they meet in one task; for that they are sorted, in small pieces.
    with setting(spark, MERGE_SESSIONS_EARLY, "true"), setting(spark, PIECE_BYTES, SESSION_PIECE):
        mark = final_watermark(run_available(writer))
    tail = live.sessions_batch(read_topic(spark, table_path(tables_dir, "source_topic")), gap_minutes)
    if mark is not None:
        tail = tail.where(F.col("session_end") > F.lit(mark))
    return _finish(spark, path, out.schema, tail, ["topic", "session_start"])


def dedup_sink_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """First arrival of each key on each sink topic, never emitted twice."""
    snk = read_topic_stream(spark, stream_files(tables_dir, "sink_topic"))
    base = work_dir or new_work_dir(spark, "dedup-sink")
    run_available(firsts.first_arrivals_writer(snk, f"{base}/checkpoint", f"{base}/out"))
    return firsts.read_emitted(spark, f"{base}/out", firsts.FIRST_ARRIVAL_SCHEMA)


def first_delivery_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """First source write against first sink arrival per key, as a stream."""
    src, snk = _streams(spark, tables_dir)
    base = work_dir or new_work_dir(spark, "first-delivery")
    run_available(firsts.first_deliveries_writer(src, snk, f"{base}/checkpoint", f"{base}/out"))
    return firsts.read_emitted(spark, f"{base}/out", firsts.FIRST_DELIVERY_SCHEMA)


def job_monitor(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live monitor into the measurement store; returns the stored rows.
    Keys that are hot in the topics' history are spread over several
    join-state partitions."""
    base = work_dir or new_work_dir(spark, "monitor")
    hot = _kept_hot_keys(spark, tables_dir, base)
    src, snk = _streams(spark, tables_dir)
    with state_on_disk(spark):
        run_available(monitor.monitor_writer(src, snk, f"{base}/checkpoint", f"{base}/store", hot_keys=hot))
    if not exists(spark, f"{base}/store"):  # without any pair the monitor never wrote a store
        return spark.createDataFrame([], "key string, latency bigint, epoch_id int, time timestamp")
    return store.read_by_day(spark, f"{base}/store").select("key", "latency", "epoch_id", "time")


def job_dashboard(
    spark: SparkSession, tables_dir: str, url: str | None = None, properties: dict[str, str] | None = None, work_dir: str | None = None
) -> DataFrame:
    """Latencies of both topics and their averages per minute, kept in a
    relational database; returns the table of averages.  Without ``url`` the
    database lives in this session's memory, one for each ``work_dir``."""
    base = work_dir or new_work_dir(spark, "dashboard")
    hot = _kept_hot_keys(spark, tables_dir, base)
    if url is None:
        url, properties = jdbc.embedded_url(spark, f"{zlib.crc32(base.encode()):08x}"), {"driver": jdbc.DERBY_DRIVER}
    board = Dashboard(spark, url, properties or {}, monitor=base)
    with state_on_disk(spark):
        run_available(monitor.dashboard_writer(*_streams(spark, tables_dir), f"{base}/checkpoint", board, hot_keys=hot))
    return board.averages()


def job_inspect_monitor(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Messages that a stopped match of both topics still waits for, by side,
    topic and age, taken from its saved state alone.  The match goes on from
    the same ``work_dir`` when ``match_latency_stream`` is called with it."""
    base = work_dir or new_work_dir(spark, "match-stream")
    match_latency_stream(spark, tables_dir, base)
    saved, path = saved_messages(spark, f"{base}/checkpoint"), new_work_dir(spark, "saved-messages")
    saved.write.parquet(path)  # the state is opened once, however often its messages are read
    return waiting_messages(spark.read.schema(saved.schema).parquet(path))


def job_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None, table_name: str | None = None) -> DataFrame:
    """Append the source topic to the relay table, a catalog table that is
    created if absent.  Without ``table_name`` it is named after the job's folder."""
    base = work_dir or new_work_dir(spark, "ingest")
    name = table_name or f"relay_{zlib.crc32(base.encode()):08x}"
    src = read_topic_stream(spark, stream_files(tables_dir, "source_topic"))
    query = relay.start_ingest_table(src, f"{base}/checkpoint", name, table_path=f"{base}/table", trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.table(name)


def job_publish(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Publish relay table rows to a sink topic; returns (key, value) published."""
    base = work_dir or new_work_dir(spark, "publish")
    rows = relay.read_table_stream(spark, stream_files(tables_dir, "relay_rows"))
    run_available(relay.publish_writer(rows, f"{base}/checkpoint", f"{base}/topic"))
    published = read_topic(spark, file_topic_files(f"{base}/topic"))
    return published.select("key", F.col("value").cast("string").alias("value"))


def job_relay(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Source topic -> relay table -> sink topic, as two chained streams."""
    base = work_dir or new_work_dir(spark, "relay")
    src = read_topic_stream(spark, stream_files(tables_dir, "source_topic"))
    run_available(relay.ingest_writer(src, f"{base}/ingest-checkpoint", f"{base}/table"))
    rows = relay.read_table_stream(spark, f"{base}/table")
    run_available(relay.publish_writer(rows, f"{base}/publish-checkpoint", f"{base}/topic"))
    published = read_topic(spark, file_topic_files(f"{base}/topic"))
    return published.select("key", F.col("value").cast("string").alias("value"))


def relay_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge the source topic stream into a table keyed by message key."""
    base = work_dir or new_work_dir(spark, "upsert")
    src = read_topic_stream(spark, stream_files(tables_dir, "source_topic"))
    run_available(upsert.upsert_writer(src, f"{base}/checkpoint", f"{base}/table"))
    return upsert.read_upserted(spark, f"{base}/table")
