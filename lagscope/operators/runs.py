"""Benchmark runs: which run produced a message, and what each run offered.

A source row belongs to the run on its topic whose start is the latest not
after the row's timestamp (ties go to the larger run_id), provided that run
was not stopped at or before the timestamp.  Each run therefore owns the
half-open interval [started_at, min(next start, stopped_at)) of its topic.

The row-to-interval match is a range join.  It is made an equi-join on
(topic, day) by listing each interval under every UTC day it touches; the
run table is tiny next to the messages, so the rows are never shuffled by
topic alone, and a hot topic still spreads over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagscope.functions.columns import MICROS_PER_DAY


def run_intervals(runs: DataFrame) -> DataFrame:
    """(run_id, topic, _start, _end) with _end null when the run never ends."""
    order = Window.partitionBy("source_topic").orderBy("started_at", "run_id")
    return runs.select(
        "run_id",
        F.col("source_topic").alias("_run_topic"),
        F.col("started_at").alias("_start"),
        F.least(F.lead("started_at").over(order), F.col("stopped_at")).alias("_end"),
    ).where(F.col("_end").isNull() | (F.col("_end") > F.col("_start")))


def _bucket(us, width: int):
    return F.call_function("div", us - F.pmod(us, F.lit(width)), F.lit(width))


def attribute(rows: DataFrame, runs: DataFrame, *, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Add ``run_id`` (null when no run owns the row) to every row of ``rows``.

    ``rows`` needs ``topic`` and ``timestamp``.  Intervals that end are
    listed under every day they touch and joined on (topic, day).  A run
    that never ends is the last of its topic, so there is at most one per
    topic; those few are joined on topic alone.  The rows are read once and
    never shuffled by topic.  The open-ended runs are broadcast without a
    size estimate because that table holds at most one row per topic.
    """
    iv = run_intervals(runs)
    start_us, end_us = F.unix_micros("_start"), F.unix_micros("_end")
    listed = iv.where(F.col("_end").isNotNull()).select(
        "run_id",
        "_run_topic",
        "_start",
        "_end",
        F.explode(F.sequence(_bucket(start_us, bucket_micros), _bucket(end_us - 1, bucket_micros))).alias("_bucket"),
    )
    open_ended = iv.where(F.col("_end").isNull()).select(
        F.col("run_id").alias("_open_run"), F.col("_run_topic").alias("_open_topic"), F.col("_start").alias("_open_start")
    )
    keyed = rows.withColumn("_bucket", _bucket(F.unix_micros("timestamp"), bucket_micros))
    closed_cond = (
        (keyed["topic"] == listed["_run_topic"])
        & (keyed["_bucket"] == listed["_bucket"])
        & (keyed["timestamp"] >= listed["_start"])
        & (keyed["timestamp"] < listed["_end"])
    )
    step = keyed.join(listed, closed_cond, "left").select(*[keyed[c] for c in rows.columns], listed["run_id"])
    open_cond = (F.col("topic") == F.col("_open_topic")) & (F.col("timestamp") >= F.col("_open_start"))
    joined = step.join(F.broadcast(open_ended), open_cond, "left")
    return joined.select(*rows.columns, F.coalesce(F.col("run_id"), F.col("_open_run")).alias("run_id"))
