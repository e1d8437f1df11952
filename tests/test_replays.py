"""Live jobs over recorded traffic: rhythm, restarts, laws of hops, load and recovery.  All messages are made up."""

import tempfile
import time

import pytest
from pyspark.sql import functions as F

from lagscope.plans import replays
from lagscope.sources.topics import read_topic_folder
from lagscope.streaming.replay import finish_replay, recorded_rhythm, replay_writer, ticks, write_schedule
from tests.rows import topic_rows

SEC = 1_000_000


def messages():
    rows = [(f"k{i % 50}", f"{i}", f"in.{i % 2}", i % 3, i, i * 100_000) for i in range(200)]
    return rows + [(None, "x", "in.0", 0, 900, 5 * SEC), ("k1", None, "in.1", 0, 901, 5 * SEC), ("k1", "1", "in.1", 0, 902, 20 * SEC)]


@pytest.fixture(scope="module")
def tables(spark):
    base = tempfile.mkdtemp(prefix="lagscope-tables-")
    topic_rows(spark, messages()).write.parquet(f"{base}/source_topic.parquet")
    return base


def texts(df):
    return sorted(((bytes(k) if k is not None else None, bytes(v) if v is not None else None) for k, v in df.select("key", "value").collect()), key=repr)


def test_replay_keeps_rhythm_and_messages(spark, tables):
    base = tempfile.mkdtemp(prefix="lagscope-replay-")
    rows = replays.job_replay_trace(spark, tables, seconds=4, work_dir=base).collect()
    due = {(r.topic, r.partition, r.offset): r.due_ms for r in rows}
    assert due == {(t, p, o): pytest.approx(4000 * us / (20 * SEC)) for _, _, t, p, o, us in messages()} and len(rows) == 203
    assert texts(spark.createDataFrame(rows)) == texts(topic_rows(spark, messages()))
    sent = read_topic_folder(spark, f"{base}/topic", "due_ms double").select("topic", F.unix_micros("timestamp").alias("at"), "due_ms").collect()
    assert {r.topic for r in sent} == {"replay.in.0", "replay.in.1"}
    start = min(r["at"] for r in sent) / 1000 - 1000
    assert all(r["at"] / 1000 - start >= r.due_ms - 100 for r in sent)


def test_a_paused_replay_goes_on_without_a_burst(spark):
    base = tempfile.mkdtemp(prefix="lagscope-replay-")
    write_schedule(recorded_rhythm(topic_rows(spark, messages()), 5), f"{base}/schedule")
    first = replay_writer(spark, f"{base}/schedule", f"{base}/topic", f"{base}/checkpoint").start()
    while not first.lastProgress or first.lastProgress.batchId < 2:
        time.sleep(0.05)
    first.stop()
    time.sleep(3)
    finish_replay(replay_writer(spark, f"{base}/schedule", f"{base}/topic", f"{base}/checkpoint").start(), ticks(5))
    sent = read_topic_folder(spark, f"{base}/topic", "due_ms double")
    assert texts(sent) == texts(topic_rows(spark, messages()))
    times = [r["timestamp"] for r in sent.where("due_ms > 0").groupBy(F.ceil(F.col("due_ms") / 1000).alias("tick")).agg(F.min("timestamp").alias("timestamp")).orderBy("tick").collect()]
    gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
    assert len(times) == 5 and max(gaps) > 2.5 and all(gap > 0.5 for gap in gaps[2:])


def test_hops_follow_each_other(spark, tables):
    rows = replays.job_hop_latency(spark, tables, seconds=3).collect()
    assert sorted(bytes(r.key) for r in rows) == sorted(f"k{i}".encode() for i in range(50))
    assert all(r.source_ts <= r.table_ts <= r.sink_ts and r.to_table_ms >= 0 and r.to_topic_ms >= 0 for r in rows)


def test_load_is_recorded_batch_by_batch(spark, tables):
    batches = replays.job_watch_load(spark, tables, seconds=4).orderBy("stream", "batch_id").collect()
    for name in ("ingest", "publish"):
        own = [r for r in batches if r.stream == name]
        assert own[-1].done == own[-1].offered == 203 and sum(r.rows for r in own) == 203 and len(own) > 1
        assert all(r.backlog >= 0 for r in own)
        assert all(a.ended_at <= b.ended_at and a.offered <= b.offered for a, b in zip(own, own[1:]))


def test_nothing_is_lost_over_outages(spark, tables):
    base = tempfile.mkdtemp(prefix="lagscope-drill-")
    rows = replays.job_recovery_drill(spark, tables, seconds=6, outages=2, work_dir=base).collect()
    assert sum(r.published for r in rows) == 203 and all(r.arrived >= r.published > 0 for r in rows)
    drills = spark.read.parquet(f"{base}/outages").collect()
    assert len(drills) == 2 and all(r.began_at <= r.resumed_at <= r.caught_up_at for r in drills)


def test_an_empty_topic(spark):
    base = tempfile.mkdtemp(prefix="lagscope-tables-")
    topic_rows(spark, []).write.parquet(f"{base}/source_topic.parquet")
    for job in (replays.job_replay_trace, replays.job_hop_latency, replays.job_watch_load):
        assert job(spark, base, seconds=1).count() == 0
