"""Relay table jobs: repeats, health profile and a keyed, idempotent relay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.plans.tables import source_topic, table


def relay_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "relay_rows")


def relay_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (id, value) rows the relay table holds more than once (nulls
    equal nulls), as left by retried commits."""
    counted = relay_rows(spark, tables_dir).groupBy("id", "value").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def relay_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, null ids and values, distinct ids and rows, repeats and the
    longest payload (in code points) of the relay table, in one row."""
    per_row = relay_rows(spark, tables_dir).groupBy("id", "value").agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_ids"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_values"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(F.char_length("value")).alias("max_value_chars"),
    )
    return out.select(
        "rows",
        "null_ids",
        "null_values",
        "distinct_ids",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "max_value_chars",
    )


def latest_per_key(messages: DataFrame) -> DataFrame:
    """The winning message of every key: the latest by (timestamp, topic,
    partition, offset).  A max over a struct is an ordinary aggregate with
    map-side combining, so a key repeated millions of times is reduced in
    every task before it moves.  Tombstones (null payloads) are kept here so
    they keep shadowing older messages; drop them when reading the table."""
    ordered = F.struct("timestamp", "topic", "partition", "offset", "value")
    return (
        messages.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max(ordered).alias("_w"))
        .select(
            "key",
            F.col("_w.value").alias("value"),
            F.col("_w.topic").alias("topic"),
            F.col("_w.partition").alias("partition"),
            F.col("_w.offset").alias("offset"),
            F.col("_w.timestamp").alias("timestamp"),
        )
    )


def live_rows(upserted: DataFrame) -> DataFrame:
    """The keyed table as readers see it: tombstoned keys removed, payload as text."""
    return upserted.where(F.col("value").isNotNull()).select(
        "key", F.col("value").cast("string").alias("value"), "topic", "partition", "offset", "timestamp"
    )


def relay_upsert_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the keyed relay: the latest message of every key."""
    return live_rows(latest_per_key(source_topic(spark, tables_dir)))
