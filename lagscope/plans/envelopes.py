"""Topic record checks: validity, ordering, offset gaps, sizes, throughput
and payload decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.functions.payload import payload_fields
from lagscope.operators import envelopes as E
from lagscope.operators.delivery import tagged
from lagscope.plans.tables import sink_topic, source_topic
from lagscope.sources.storage import new_work_dir

_RECORD = ["key", "value", "topic", "partition", "offset", "timestamp"]


def _sides(spark: SparkSession, tables_dir: str, cols: list[str] = _RECORD) -> DataFrame:
    return tagged(source_topic(spark, tables_dir), sink_topic(spark, tables_dir), cols)


def validate_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic at each end: null keys, tombstones, non-UTF-8 keys, late rows
    and repeated offsets.  Run it before matching jobs read the topics."""
    return E.envelope_validation(_sides(spark, tables_dir), ["side", "topic"])


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records older than a record at a lower offset of the same partition."""
    late = E.late_rows(_sides(spark, tables_dir, ["topic", "partition", "offset", "timestamp"]), ["side", "topic", "partition"])
    return late.select("side", "topic", "partition", "offset", "timestamp", "lateness_ms")


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of offsets missing inside each topic partition."""
    return E.offset_gaps(_sides(spark, tables_dir, ["topic", "partition", "offset"]), ["side", "topic", "partition"])


def payload_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload byte sizes per topic, with an exact p99 and large-payload count."""
    return E.payload_sizes(_sides(spark, tables_dir, ["topic", "value"]), ["side", "topic"])


def throughput_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per UTC minute on every source and sink topic."""
    return E.per_minute(_sides(spark, tables_dir, ["topic", "timestamp"]), ["side", "topic"])


def parsed_payloads(rows: DataFrame) -> DataFrame:
    """Decode payloads into code1 and status; invalid ones keep nulls there."""
    text = F.col("value").cast("string")
    f = payload_fields(text)
    return rows.where(F.col("value").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        F.when(f["valid"], f["code"].try_cast("int")).alias("code1"),
        F.when(f["valid"], f["status"]).alias("status"),
        f["has_filler"].alias("has_filler"),
        f["valid"].alias("valid"),
        text.alias("payload"),
    )


def parse_payloads(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Decode source payloads and write the ones that break the workload's
    format, with their position and raw payload, to a quarantine table.

    The quarantine is written to ``quarantine_path`` (a fresh folder under
    the session's working folder by default) before the decoded rows are
    returned.
    """
    parsed = parsed_payloads(source_topic(spark, tables_dir))
    path = quarantine_path or new_work_dir(spark, "quarantine")
    parsed.where(~F.col("valid")).select("topic", "partition", "offset", "payload").write.mode("append").parquet(path)
    return parsed.drop("payload")
