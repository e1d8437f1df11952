"""Streaming jobs: stream equals batch, late data across restarts, state and
idempotent sinks."""

import os
import random
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from lagscope.operators.workload import workload_rows
from lagscope.plans import streams
from lagscope.sources.topics import TOPIC_SCHEMA, file_topic_files, read_topic, read_topic_stream
from lagscope.streaming import firsts, losses, relay, upsert
from lagscope.streaming.generate import producer_writer, publish_runs
from lagscope.streaming.runner import run_available
from tests.rows import topic_rows

SEC = 1_000_000
T0 = 1_772_323_200 * SEC  # 2026-03-01 00:00:00 UTC


class Feed:
    """Two folders that receive one Parquet file per step, read as streams."""

    def __init__(self, spark):
        self.spark = spark
        self.base = tempfile.mkdtemp(prefix="lagscope-feed-")
        self.step = 0

    def add(self, source_rows, sink_rows):
        self.step += 1
        for side, rows in (("source", source_rows), ("sink", sink_rows)):
            if rows:
                topic_rows(self.spark, rows).coalesce(1).write.parquet(f"{self.base}/{side}/step-{self.step:03d}")

    def streams(self):
        return tuple(
            self.spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{self.base}/{side}/step-*") for side in ("source", "sink")
        )

    def snapshots(self):
        return tuple(read_topic(self.spark, f"{self.base}/{side}/step-*") for side in ("source", "sink"))


def _run(df, base, mode="append"):
    run_available(
        df.writeStream.outputMode(mode).format("parquet").option("path", f"{base}/out").option("checkpointLocation", f"{base}/cp")
    )


def _late_steps():
    return [
        ([("a", "1", "in", 0, 0, T0), ("b", "1", "in", 0, 1, T0 + SEC), ("c", "1", "in", 0, 2, T0 + 2 * SEC)],
         [("a", "1", "out", 0, 0, T0 + SEC)]),
        ([("d", "1", "in", 0, 3, T0 + 1000 * SEC)], [("b", "1", "out", 0, 1, T0 + 5 * SEC), ("d", "1", "out", 0, 2, T0 + 1001 * SEC)]),
        ([("e", "1", "in", 0, 4, T0 + 2000 * SEC)], [("c", "1", "out", 0, 3, T0 + 3 * SEC), ("e", "1", "out", 0, 4, T0 + 2001 * SEC)]),
    ]


def test_dedup_and_first_delivery_never_repeat(spark):
    feed = Feed(spark)
    out1, out2 = tempfile.mkdtemp(), tempfile.mkdtemp()
    steps = [
        ([("k", "1", "in", 0, 0, T0)], [("k", "1", "out", 0, 0, T0 + 5 * SEC), ("k", "1", "out", 1, 0, T0 + 4 * SEC)]),
        ([("k", "1", "in", 0, 1, T0 - SEC), ("j", "1", "in", 0, 2, T0)], [("k", "1", "out", 0, 1, T0 + SEC), ("j", "1", "out", 0, 2, T0 + 2 * SEC)]),
    ]
    for src_rows, sink_rows in steps:
        feed.add(src_rows, sink_rows)
        for _ in range(2):
            s, k = feed.streams()
            run_available(firsts.first_arrivals_writer(k, f"{out1}/cp", f"{out1}/out"))
            s, k = feed.streams()
            run_available(firsts.first_deliveries_writer(s, k, f"{out2}/cp", f"{out2}/out"))
    arrivals = firsts.read_emitted(spark, f"{out1}/out", firsts.FIRST_ARRIVAL_SCHEMA)
    got = sorted((r.topic, r.key, r.partition, r.offset) for r in arrivals.collect())
    assert got == [("out", "j", 0, 2), ("out", "k", 1, 0)]
    deliveries = firsts.read_emitted(spark, f"{out2}/out", firsts.FIRST_DELIVERY_SCHEMA)
    assert sorted((r.key, r.latency) for r in deliveries.collect()) == [("j", 2000), ("k", 4000)]


def test_first_delivery_waits_for_both_ends(spark):
    feed = Feed(spark)
    out = tempfile.mkdtemp()
    feed.add([("x", "1", "in", 0, 0, T0)], [])
    feed.add([], [("y", "1", "out", 0, 0, T0)])
    feed.add([("x", "1", "in", 0, 1, T0 - SEC)], [("x", "1", "out", 0, 1, T0 + 3 * SEC)])
    for _ in range(3):
        s, k = feed.streams()
        run_available(firsts.first_deliveries_writer(s, k, f"{out}/cp", f"{out}/out"))
    got = firsts.read_emitted(spark, f"{out}/out", firsts.FIRST_DELIVERY_SCHEMA).collect()
    assert [(r.key, r.latency) for r in got] == [("x", 4000)]


def test_ingest_publish_relay_round_trip(spark, sf0001):
    base = tempfile.mkdtemp(prefix="lagscope-relay-")
    src = read_topic_stream(spark, f"{sf0001}/source_topic*.parquet")
    run_available(relay.ingest_writer(src, f"{base}/cp1", f"{base}/table"))
    run_available(relay.ingest_writer(read_topic_stream(spark, f"{sf0001}/source_topic*.parquet"), f"{base}/cp1", f"{base}/table"))
    table = spark.read.schema(relay.RELAY_SCHEMA).parquet(f"{base}/table")
    expected = read_topic(spark, f"{sf0001}/source_topic.parquet").select(F.col("key").alias("id"), F.col("value").cast("string").alias("value"))
    assert table.count() == expected.count()
    assert table.exceptAll(expected).count() == 0
    run_available(relay.publish_writer(relay.read_table_stream(spark, f"{base}/table"), f"{base}/cp2", f"{base}/topic"))
    published = read_topic(spark, file_topic_files(f"{base}/topic")).select("key", F.col("value").cast("string").alias("value"))
    back = expected.select(F.col("id").alias("key"), "value")
    assert published.count() == back.count() and published.exceptAll(back).count() == 0


def test_upsert_latest_wins_and_tombstone_deletes(spark):
    feed = Feed(spark)
    base = tempfile.mkdtemp(prefix="lagscope-upsert-")
    feed.add([("a", "v1", "in", 0, 0, T0), ("b", "v1", "in", 0, 1, T0), ("c", "v1", "in", 0, 2, T0)], [])
    feed.add([("a", "v2", "in", 0, 3, T0 + SEC), ("b", None, "in", 0, 4, T0 + SEC), ("c", "old", "in", 0, 5, T0 - SEC)], [])
    for _ in range(2):
        s, _k = feed.streams()
        run_available(upsert.upsert_writer(s, f"{base}/cp", f"{base}/table"))
    got = sorted((bytes(r.key), r.value) for r in upsert.read_upserted(spark, f"{base}/table").collect())
    assert got == [(b"a", "v2"), (b"c", "v1")]


def test_upsert_reads_the_last_snapshot_and_what_follows(spark):
    feed = Feed(spark)
    base = tempfile.mkdtemp(prefix="lagscope-upsert-")
    steps = [
        [("a", "v1", "in", 0, 0, T0), ("b", "v1", "in", 0, 1, T0), ("c", "v1", "in", 0, 2, T0)],
        [("b", None, "in", 0, 3, T0 + SEC)],
        [("a", "v2", "in", 0, 4, T0 + SEC), ("b", "late", "in", 0, 5, T0)],
        [("c", None, "in", 0, 6, T0 + SEC), ("d", "v1", "in", 0, 7, T0)],
        [("d", "v2", "in", 0, 8, T0 + SEC)],
    ]
    for rows in steps:
        feed.add(rows, [])
        run_available(upsert.upsert_writer(feed.streams()[0], f"{base}/cp", f"{base}/table", snapshot_every=2))
    table = upsert.read_upserted(spark, f"{base}/table")
    assert sorted((bytes(r.key), r.value) for r in table.collect()) == [(b"a", "v2"), (b"d", "v2")]
    # Batches before the newest snapshot are not read any more.
    read = {name.split("/")[-2][:18] for name in table.inputFiles()}
    assert read == {"before-00000000000", "batch-000000000004"}


def test_producer_continues_after_a_stop_without_a_burst(spark):
    base = tempfile.mkdtemp(prefix="lagscope-gen-")
    # Made-up settings of a short run.
    run = dict(run_id=9, source_topic="lt.in.test", key_prefix="g-", rows=110, rows_per_second=20, partitions=2,
               seconds=6, code1_min=1, code1_max=3, code2_values=["on", "off"], null_fraction=0.5)
    first = producer_writer(spark, [run], f"{base}/cp", f"{base}/topic").start()
    while first.lastProgress is None:
        time.sleep(0.1)
    first.stop()
    time.sleep(3)
    publish_runs(spark, [run], f"{base}/cp", topic_path=f"{base}/topic")
    got = read_topic(spark, f"{base}/topic")
    rows = got.select(F.col("key").cast("string").alias("k"), F.col("value").cast("string").alias("v")).collect()
    runs_df = spark.createDataFrame(
        [tuple(run[c] for c in ["run_id", "rows", "code1_min", "code1_max", "code2_values", "null_fraction"])],
        "run_id long, rows long, code1_min int, code1_max int, code2_values array<string>, null_fraction double",
    )
    expected = [(f"g-{r.id}", f"{r.code1}-{r.code2}" if r.code2 else f"{r.code1}") for r in workload_rows(runs_df, seed=7).collect()]
    assert sorted((r.k, r.v) for r in rows) == sorted(expected)
    assert max(r["count"] for r in got.groupBy("timestamp").count().collect()) <= 20
    assert got.select("partition", "offset").distinct().count() == 110


def test_jobs_resume_in_their_folder(spark, sf0001):
    """A second call adds the rows that came since; the result is that of one call over everything."""
    tables = tempfile.mkdtemp(prefix="lagscope-tables-")
    topics = {name: read_topic(spark, f"{sf0001}/{name}.parquet") for name in ("source_topic", "sink_topic")}
    jobs = ["bounded_match_stream", "windowed_latency_stream", "throughput_stream", "undelivered_stream", "producer_sessions",
            "match_latency_stream", "job_ingest"]
    folders = {name: tempfile.mkdtemp(prefix=f"lagscope-{name}-") for name in jobs}
    cut = F.lit("2026-03-10 00:00:00").cast("timestamp")
    for part in (F.col("timestamp") < cut, F.col("timestamp") >= cut):
        for name, rows in topics.items():
            rows.where(part).coalesce(1).write.mode("append").parquet(f"{tables}/{name}.parquet")
        results = {name: getattr(streams, name)(spark, tables, work_dir=folders[name]) for name in jobs}
    for name, got in results.items():
        expected = getattr(streams, name)(spark, sf0001)
        assert got.count() == expected.count() > 0, name
        assert got.exceptAll(expected).count() == 0, name


def _stream_rows(spark, df, base):
    _run(df, base)
    return spark.read.schema(df.schema).parquet(f"{base}/out")


def test_catalog_table_ingest_and_incremental_read(spark, sf0001):
    import uuid

    base = tempfile.mkdtemp(prefix="lagscope-catalog-")
    name = f"relay_{uuid.uuid4().hex[:8]}"
    src = read_topic_stream(spark, f"{sf0001}/source_topic*.parquet")
    query = relay.start_ingest_table(src, f"{base}/cp", name, table_path=f"{base}/table", trigger={"availableNow": True})
    query.awaitTermination()
    stored = spark.read.table(name)
    expected = read_topic(spark, f"{sf0001}/source_topic.parquet").select(
        F.col("key").alias("id"), F.col("value").cast("string").alias("value")
    )
    assert stored.count() == expected.count() and stored.exceptAll(expected).count() == 0
    out = tempfile.mkdtemp(prefix="lagscope-out-")
    _run(relay.row_to_message(relay.read_table_stream(spark, table_name=name)), out)
    assert spark.read.parquet(f"{out}/out").count() == expected.count()
    spark.sql(f"DROP TABLE {name}")


def test_first_arrivals_guard_batches_sharing_a_timestamp(spark):
    import datetime as dt

    base = tempfile.mkdtemp(prefix="lagscope-firsts-")
    same = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
    schema = (
        "topic string, key binary, _first struct<timestamp:timestamp,partition:int,offset:bigint>, "
        "_first_seen timestamp, _last_seen timestamp"
    )
    first = spark.createDataFrame([("t", bytearray(b"k"), (same, 0, 1), same, same)], schema)
    # The next batch carries the same millisecond: "k" looks new again, "j" is new.
    second = spark.createDataFrame(
        [("t", bytearray(b"k"), (same, 0, 1), same, same), ("t", bytearray(b"j"), (same, 1, 2), same, same)], schema
    )
    emit = firsts.new_arrivals(f"{base}/out")
    emit(first, 0)
    emit(second, 1)
    emit(second, 1)  # a replay of batch 1 rewrites its folder
    got = sorted(r.key for r in firsts.read_emitted(spark, f"{base}/out", firsts.FIRST_ARRIVAL_SCHEMA).collect())
    assert got == ["j", "k"]


@pytest.mark.parametrize("job", ["windowed_latency_stream", "bounded_match_stream", "job_monitor", "match_latency_stream"])
def test_matches_keep_their_state_on_disk(spark, sf0001, job):
    base = tempfile.mkdtemp(prefix="lagscope-tests-")
    getattr(streams, job)(spark, sf0001, work_dir=base)
    with open(f"{base}/checkpoint/offsets/0") as first_batch:
        assert "RocksDBStateStoreProvider" in first_batch.read()


def test_waiting_messages_are_read_from_the_state_once(spark, sf0001):
    assert streams.job_inspect_monitor(spark, sf0001).inputFiles()  # the state itself has no such files


def test_sessions_are_merged_in_small_pieces(spark, sf0001, monkeypatch):
    pieces = []

    def run(writer):
        pieces.append(int(spark.conf.get("spark.sql.files.maxPartitionBytes")))
        return run_available(writer)

    monkeypatch.setattr(streams, "run_available", run)
    streams.producer_sessions(spark, sf0001)
    assert pieces == [8 << 20]


def test_loss_alarm_keeps_no_join_state(spark, sf0001):
    """A long history is judged as tables; what waits is what one deadline before the watermark left open."""
    base = tempfile.mkdtemp(prefix="lagscope-tests-")
    assert streams.undelivered_stream(spark, sf0001, work_dir=base).count() > 0
    assert "state" not in {name for _, names, _ in os.walk(base) for name in names}
    waiting = sum(side.count() for side in losses.read_waiting(spark, f"{base}/alarm"))
    assert 0 < waiting < 0.1 * read_topic(spark, f"{sf0001}/source_topic.parquet").count()


def test_loss_alarm_reports_each_loss_once_across_restarts(spark):
    feed, path = Feed(spark), tempfile.mkdtemp(prefix="lagscope-out-")
    steps = [
        ([("a", "1", "in", 0, 0, T0), ("b", "1", "in", 0, 1, T0 + 90 * SEC), ("c", "1", "in", 0, 2, T0 + 100 * SEC), (None, "1", "in", 0, 3, T0)],
         [("x", "1", "out", 0, 0, T0 + 101 * SEC)], ["a"]),
        # b is answered on its deadline, c a microsecond after it; d would have been due before the restart.
        ([("z", "1", "in", 0, 4, T0 + 300 * SEC), ("d", "1", "in", 0, 5, T0)],
         [("b", "1", "out", 0, 1, T0 + 150 * SEC), ("c", "1", "out", 0, 2, T0 + 160 * SEC + 1), ("y", "1", "out", 0, 3, T0 + 300 * SEC)], ["a", "c"]),
        ([("y", "1", "in", 0, 6, T0 + 295 * SEC), ("e", "1", "in", 0, 7, T0 + 900 * SEC)], [("e", "1", "out", 0, 4, T0 + 900 * SEC)], ["a", "c", "z"]),
    ]
    for source, sink, expected in steps:
        feed.add(source, sink)
        run_available(losses.losses_writer(*feed.streams(), f"{path}/checkpoint", path))
        assert sorted(r.key for r in losses.read_losses(spark, path).collect()) == expected
