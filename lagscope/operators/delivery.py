"""Delivery accounting: what each key did at the two ends.

``key_ledger`` puts both topics through one shuffle: the rows are tagged
with their side, unioned, and counted per key with map-side combining, so a
key holding a large share of the rows is reduced before it moves.  Lost,
sink-only, matched and repeated keys are then filters on the ledger rather
than separate joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagscope.functions.columns import exact_percentiles, key_text, latency_ms


def tagged(source: DataFrame, sink: DataFrame, cols: list[str]) -> DataFrame:
    """Both topics as one frame with ``side`` = 'source' or 'sink'."""
    return source.select(F.lit("source").alias("side"), *cols).unionByName(
        sink.select(F.lit("sink").alias("side"), *cols)
    )


def key_ledger(source: DataFrame, sink: DataFrame, *, with_sink_topics: bool = False) -> DataFrame:
    """One row per key (the null key included) with its row counts and first
    and last timestamps at each end.

    Columns: key (bytes), source_rows, sink_rows, first_source_ts,
    last_source_ts, first_sink_ts, last_sink_ts and, if asked, sink_topics
    (distinct sink topics, sorted by code point).
    """
    both = tagged(source, sink, ["key", "timestamp", "topic"])
    is_src = F.col("side") == "source"
    is_snk = F.col("side") == "sink"
    aggs = [
        F.count(F.when(is_src, 1)).alias("source_rows"),
        F.count(F.when(is_snk, 1)).alias("sink_rows"),
        F.min(F.when(is_src, F.col("timestamp"))).alias("first_source_ts"),
        F.max(F.when(is_src, F.col("timestamp"))).alias("last_source_ts"),
        F.min(F.when(is_snk, F.col("timestamp"))).alias("first_sink_ts"),
        F.max(F.when(is_snk, F.col("timestamp"))).alias("last_sink_ts"),
    ]
    if with_sink_topics:
        aggs.append(F.sort_array(F.collect_set(F.when(is_snk, F.col("topic")))).alias("sink_topics"))
    return both.groupBy("key").agg(*aggs)


def delivery_counts(ledger: DataFrame) -> DataFrame:
    """Delivery accounting in one row (see the job of the same name)."""
    k = F.col("key").isNotNull()
    m, n = F.col("source_rows"), F.col("sink_rows")
    return ledger.agg(
        F.coalesce(F.sum(m), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("sink_rows"),
        F.coalesce(F.sum(F.when(~k, m)), F.lit(0)).cast("long").alias("source_null_keys"),
        F.coalesce(F.sum(F.when(~k, n)), F.lit(0)).cast("long").alias("sink_null_keys"),
        F.count(F.when(k & (m > 0), 1)).alias("source_keys"),
        F.count(F.when(k & (n > 0), 1)).alias("sink_keys"),
        F.count(F.when(k & (m > 0) & (n > 0), 1)).alias("matched_keys"),
        F.count(F.when(k & (m > 0) & (n == 0), 1)).alias("lost_keys"),
        F.count(F.when(k & (m == 0) & (n > 0), 1)).alias("sink_only_keys"),
        F.count(F.when(k & (n >= 2), 1)).alias("redelivered_keys"),
        F.coalesce(F.sum(F.when(k, m * n)), F.lit(0)).cast("long").alias("pairs"),
    )


def lost_keys(ledger: DataFrame) -> DataFrame:
    """Source keys never seen at the sink."""
    return ledger.where(F.col("key").isNotNull() & (F.col("source_rows") > 0) & (F.col("sink_rows") == 0)).select(
        key_text("key").alias("key"), "source_rows", "first_source_ts", "last_source_ts"
    )


def sink_only_keys(ledger: DataFrame) -> DataFrame:
    """Sink keys never written to the source."""
    return ledger.where(F.col("key").isNotNull() & (F.col("source_rows") == 0) & (F.col("sink_rows") > 0)).select(
        key_text("key").alias("key"), "sink_rows", "first_sink_ts", "sink_topics"
    )


def first_deliveries(ledger: DataFrame) -> DataFrame:
    """Per key seen at both ends: first source write, first sink arrival and
    the latency between them."""
    both = ledger.where(F.col("key").isNotNull() & (F.col("source_rows") > 0) & (F.col("sink_rows") > 0))
    return both.select(
        key_text("key").alias("key"),
        "first_source_ts",
        "first_sink_ts",
        latency_ms("first_source_ts", "first_sink_ts").alias("latency"),
        "source_rows",
        "sink_rows",
    )


def first_delivery_percentiles(first: DataFrame, qs=(0.5, 0.99)) -> DataFrame:
    """keys and exact p50/p99 of first-delivery latency; one row, nulls with no key."""
    counted = first.groupBy("latency").agg(F.count(F.lit(1)).alias("_n"))
    out = counted.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("keys"),
        exact_percentiles("latency", qs, "_n").alias("_q"),
    )
    return out.select("keys", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms"))


def key_multiplicity(ledger: DataFrame) -> DataFrame:
    """Keys and pairs per combination of source and sink copy counts."""
    per_key = ledger.where(F.col("key").isNotNull()).select(
        F.col("source_rows").alias("source_copies"), F.col("sink_rows").alias("sink_copies")
    )
    return (
        per_key.groupBy("source_copies", "sink_copies")
        .agg(F.count(F.lit(1)).alias("keys"))
        .withColumn("pairs", F.col("keys") * F.col("source_copies") * F.col("sink_copies"))
    )


def repeated_keys(topic: DataFrame, topic_name: str = "topic") -> DataFrame:
    """(topic, key) groups with two or more rows: copies, tombstones, first
    and last timestamps, the spread between them and distinct payloads."""
    # Payloads of 32 bytes or more are told apart by their digest, so long ones are not shuffled.
    payload = F.when(F.octet_length("value") < 32, F.col("value")).otherwise(F.unhex(F.sha2("value", 256)))
    rows = topic.where(F.col("key").isNotNull()).select("topic", "key", "timestamp", payload.alias("value"))
    agg = rows.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.countDistinct("value").alias("distinct_values"),
    )
    return agg.where(F.col("copies") >= 2).select(
        F.col("topic").alias(topic_name),
        key_text("key").alias("key"),
        "copies",
        "tombstones",
        "first_ts",
        "last_ts",
        latency_ms("first_ts", "last_ts").alias("spread_ms"),
        "distinct_values",
    )
