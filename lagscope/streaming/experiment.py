"""A whole measured pipeline, run live.

``LivePipeline`` starts, in one session, a producer query per benchmark run,
the relay under test (topic -> table -> topic, two queries) and the live
monitor, all with processing-time triggers, so messages are measured while
they flow.  After the producers stop, the relay and the monitor drain what
is left and stop.  ``ramp_rates`` measures a relay at rising rates until one
is more than it can carry.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lagscope.operators.latency import latency_stats
from lagscope.operators.matching import match_pairs
from lagscope.sources import store
from lagscope.sources.storage import make_folder
from lagscope.sources.topics import file_topic_files, read_topic, read_topic_stream
from lagscope.streaming import monitor, relay
from lagscope.streaming.generate import last_batch, producer_writer
from lagscope.streaming.live_relay import LiveRelay, LoadRecord, backlog_growth, watch
from lagscope.streaming.replay import finish_replay


@dataclass
class LivePipeline:
    """Folders and queries of one live measurement under ``base``."""

    spark: SparkSession
    base: str
    sink_topic: str = "lagscope.relay.out"
    trigger: str = "1 second"
    queries: list = field(default_factory=list)

    @property
    def source_files(self) -> str:
        return f"{self.base}/source"

    @property
    def sink_files(self) -> str:
        return file_topic_files(f"{self.base}/sink")

    @property
    def store_path(self) -> str:
        return f"{self.base}/store"

    def start_producer(self, runs: list[dict], seed: int = 7) -> StreamingQuery:
        writer = producer_writer(self.spark, runs, f"{self.base}/checkpoints/produce", self.source_files, seed)
        producer = writer.start()
        self.queries.append(producer)
        return producer

    def start_relay_and_monitor(self) -> list:
        """Start ingest, publish and monitor.  A stream over a folder needs a
        first file to exist, so call this once the producers have written."""
        ingest = relay.ingest_writer(
            read_topic_stream(self.spark, self.source_files), f"{self.base}/checkpoints/ingest", f"{self.base}/table"
        ).trigger(processingTime=self.trigger).start()
        self._wait_for_files(f"{self.base}/table/*.parquet")
        publish = relay.publish_writer(
            relay.read_table_stream(self.spark, f"{self.base}/table"),
            f"{self.base}/checkpoints/publish",
            topic_path=f"{self.base}/sink",
            topic=self.sink_topic,
        ).trigger(processingTime=self.trigger).start()
        self._wait_for_files(self.sink_files)
        watch = monitor.monitor_writer(
            read_topic_stream(self.spark, self.source_files),
            read_topic_stream(self.spark, self.sink_files),
            f"{self.base}/checkpoints/monitor",
            self.store_path,
        ).trigger(processingTime=self.trigger).start()
        stages = [ingest, publish, watch]
        self.queries += stages
        return stages

    def _wait_for_files(self, pattern: str, timeout_s: float = 120.0) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        fs = path.getFileSystem(conf)
        deadline = time.monotonic() + timeout_s
        while time.monotonic() < deadline:
            found = fs.globStatus(path)
            if found is not None and len(found) > 0:
                return
            time.sleep(0.5)
        raise TimeoutError(f"no files matched {pattern}")

    def run(self, runs: list[dict], seed: int = 7) -> None:
        """Produce every message of the runs while relaying and monitoring, then drain."""
        try:
            producer = self.start_producer(runs, seed)
            self._wait_for_files(f"{self.source_files}/*.parquet")
            stages = self.start_relay_and_monitor()
            finish_replay(producer, last_batch(runs))
            for q in stages:
                q.processAllAvailable()
        finally:
            for q in self.queries:
                if q.isActive:
                    q.stop()
        for q in self.queries:
            if q.exception() is not None:
                raise RuntimeError(f"live query failed: {q.exception()}")

    def samples(self) -> DataFrame:
        return store.read_by_day(self.spark, self.store_path).select(*store.SAMPLE_COLUMNS)


def step_run(template: dict, rate: int, seconds: float, run_id: int) -> dict:
    """A run at ``rate`` messages per second with the settings of ``template``."""
    run = dict(template)
    run.update(run_id=run_id, rows_per_second=int(rate), rows=int(rate * seconds), seconds=int(seconds))
    return run


#: Seconds that a step may take longer than its length, as its first batch starts late.
SLACK_SECONDS = 2.0
#: Share of the offered rate by which a backlog may seem to grow, as batches take it in by steps.
GROWTH_SHARE = 0.08


def measure_step(spark: SparkSession, base: str, run: dict, bound_ms: float, seed: int = 7, **relay_options) -> dict:
    """Load a fresh relay with one run.  The rate is sustained if p99 latency
    stays within ``bound_ms`` and neither stream's backlog grows: a relay that
    falls behind steadily breaks any bound if only the run lasts long enough."""
    source = f"{base}/produced"
    make_folder(spark, source)
    live = LiveRelay(spark, base, source_files=source, **relay_options)
    load = LoadRecord(spark, f"{base}/load", {"ingest": source, "publish": live.table_path})
    producer = producer_writer(spark, [run], f"{base}/produce", source, seed).start()
    try:
        live.start()
        watch(live, load, producer, last_batch([run]))
    finally:
        producer.stop()
        live.stop()
    published = read_topic(spark, source)
    stats = latency_stats(match_pairs(published, live.delivered()), (), (0.5, 0.99), with_mean=False).first()
    first, last = published.agg(F.min("timestamp"), F.max("timestamp")).first()
    growth = backlog_growth(load.batches())
    # A producer that fell behind its rate says nothing about the relay.
    kept_rate = (last - first).total_seconds() <= 1.1 * run["seconds"] + SLACK_SECONDS
    flat = len(growth) == 2 and all(g is not None and g <= GROWTH_SHARE * run["rows_per_second"] for g in growth.values())
    return {
        "rows_per_second": run["rows_per_second"], "pairs": stats["pairs"], "p50_ms": stats["p50_ms"], "p99_ms": stats["p99_ms"],
        "backlog_growth": max((g for g in growth.values() if g is not None), default=None),
        "sustained": kept_rate and flat and stats["p99_ms"] is not None and stats["p99_ms"] <= bound_ms,
    }


def ramp_rates(
    spark: SparkSession, base: str, template: dict, rates: list[int], bound_ms: float, seconds_per_step: float, seed: int = 7, **relay_options
) -> list[dict]:
    """Measure a fresh relay at each rate in ascending order, up to the first
    one that it does not sustain.  Returns one record per step."""
    steps = []
    for i, rate in enumerate(sorted({int(r) for r in rates})):
        steps.append({"step": i} | measure_step(spark, f"{base}/step-{i:03d}", step_run(template, rate, seconds_per_step, i), bound_ms, seed, **relay_options))
        if not steps[-1]["sustained"]:
            break
    return steps
