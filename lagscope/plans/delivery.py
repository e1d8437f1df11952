"""Delivery jobs: lost, sink-only, repeated and first-delivered messages,
key skew and distinct-key estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.functions.columns import key_text
from lagscope.operators import delivery as D
from lagscope.operators.sketches import heavy_hitters
from lagscope.plans.tables import sink_topic, source_topic

#: Hashes by which keys are counted before any is counted on its own; they affect speed, not the result.
KEY_SLOTS = 1 << 16


def _ledger(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return D.key_ledger(source_topic(spark, tables_dir), sink_topic(spark, tables_dir), **kw)


def _sides(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    return D.tagged(source_topic(spark, tables_dir), sink_topic(spark, tables_dir), cols)


def delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, null keys, distinct keys, matched/lost/sink-only/redelivered keys
    and pairs, in one row."""
    return D.delivery_counts(_ledger(spark, tables_dir))


def lost_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source keys that never reached any sink topic."""
    return D.lost_keys(_ledger(spark, tables_dir))


def sink_only_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sink keys never written to the source topic, with their topics."""
    return D.sink_only_keys(_ledger(spark, tables_dir, with_sink_topics=True))


def first_delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: first source write against first sink arrival."""
    return D.first_deliveries(_ledger(spark, tables_dir))


def first_delivery_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p50/p99 of first-delivery latency, one value per matched key."""
    return D.first_delivery_percentiles(D.first_deliveries(_ledger(spark, tables_dir)))


def key_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and pairs for each combination of source and sink copy counts."""
    return D.key_multiplicity(_ledger(spark, tables_dir))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sink (topic, key) groups received more than once."""
    return D.repeated_keys(sink_topic(spark, tables_dir), "sink_topic").drop("tombstones")


def source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source (topic, key) groups written more than once."""
    return D.repeated_keys(source_topic(spark, tables_dir)).drop("spread_ms")


def hot_keys(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of their topic's rows (null keys
    count in the total but are not reported)."""
    rows = _sides(spark, tables_dir, ["topic", "key"])
    totals = rows.groupBy("side", "topic").agg(F.count(F.lit(1)).alias("_total"))
    # A hot key makes its hash hot as well, so only keys with such a hash are counted one by one.
    keyed = rows.where(F.col("key").isNotNull()).withColumn("_slot", F.pmod(F.xxhash64("key"), F.lit(KEY_SLOTS)))
    slots = keyed.groupBy("side", "topic", "_slot").agg(F.count(F.lit(1)).alias("_rows")).join(totals, ["side", "topic"])
    hot = slots.where(F.col("_rows") >= F.lit(min_share) * F.col("_total")).select("side", "topic", "_slot", "_total")
    per_key = keyed.join(F.broadcast(hot), ["side", "topic", "_slot"]).groupBy("side", "topic", "key", "_total").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_key
        .where(F.col("rows") >= F.lit(min_share) * F.col("_total"))
        .select("side", "topic", key_text("key").alias("key"), "rows", (F.col("rows") / F.col("_total")).alias("share"))
    )


def approx_hot_keys(spark: SparkSession, tables_dir: str, min_share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Heavy-hitter keys per topic in one pass; est_rows overestimates by at
    most rows / (counters + 1)."""
    hits = heavy_hitters(_sides(spark, tables_dir, ["topic", "key"]), ["side", "topic"], min_share, counters)
    return hits.select("side", "topic", key_text("key").alias("key"), "est_rows")


def approx_distinct_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate (HyperLogLog++, ``rsd`` relative standard
    deviation) of distinct non-null keys per topic at each end."""
    rows = _sides(spark, tables_dir, ["topic", "key"])
    return rows.groupBy("side", "topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("key", rsd).alias("distinct_keys"),
    )
