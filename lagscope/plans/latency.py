"""Latency jobs over the pairs of the source and sink topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagscope.functions.columns import MICROS_PER_HOUR, floor_time, key_text, utc_day
from lagscope.operators import anomaly
from lagscope.operators.latency import (
    hour_of,
    latency_counts,
    latency_sketches,
    latency_stats,
    magnitude_bucket,
    merge_latency_sketches,
    sketch_quantile,
)
from lagscope.operators.matching import match_pairs
from lagscope.operators.ranks import spread_percentiles
from lagscope.operators.tail import slow_traits, traced_pairs
from lagscope.plans.tables import sink_topic, source_topic


def topic_pairs(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return match_pairs(source_topic(spark, tables_dir), sink_topic(spark, tables_dir), **kw)


def match_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matched pair with both positions, both timestamps and the latency."""
    return topic_pairs(spark, tables_dir)


def latency_report(pairs: DataFrame, percentiles=(0.5, 0.99)) -> DataFrame:
    """One row holding [p50, p99] in ms, exact and interpolated; null with no pair."""
    stats = latency_stats(pairs, (), percentiles, with_mean=False)
    cols = [c for c in stats.columns if c.startswith("p") and c.endswith("_ms")]
    report = F.when(F.col("pairs") > 0, F.array(*[F.col(c) for c in cols]))
    return stats.select(report.alias("p50_p99_ms"))


def job_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch latency report over both topic snapshots: exact p50 and p99."""
    return latency_report(topic_pairs(spark, tables_dir))


def slow_tail_traits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traits of the slowest hundredth of each sink topic's pairs: partition,
    payload size and load at the source, to know what to tune."""
    return slow_traits(traced_pairs(source_topic(spark, tables_dir), sink_topic(spark, tables_dir)))


def percentiles_any_spread(spark: SparkSession, tables_dir: str, percentiles=(0.5, 0.99)) -> DataFrame:
    """Exact percentiles per sink topic, found by ranges of latencies, for
    topics with too many distinct latencies for one task."""
    found = spread_percentiles(latency_counts(topic_pairs(spark, tables_dir), ["sink_topic"]), ["sink_topic"], percentiles)
    return found.select("sink_topic", F.col("percentiles").alias("percentiles_ms"))


def latency_percentiles(spark: SparkSession, tables_dir: str, percentiles=(0.5, 0.99)) -> DataFrame:
    """Exact interpolated percentiles over all pairs, one column per
    percentile (``p50_ms``, ``p99_ms`` by default), plus the pair count."""
    stats = latency_stats(topic_pairs(spark, tables_dir), (), percentiles, with_mean=False)
    return stats


# Spark SQL over the matched pairs: equal latencies are counted first, so the
# exact percentile sees one row per distinct millisecond.
REPORT_OVER_PAIRS = """
SELECT percentile(latency, array(0.5, 0.99), pairs) AS p50_p99_ms
FROM (SELECT latency, count(*) AS pairs FROM {matched} GROUP BY latency)
"""


def observations(topic: DataFrame) -> DataFrame:
    """A topic's messages as observations: transport timestamp and key text;
    the payload is dropped."""
    return topic.select(F.to_timestamp("timestamp").alias("timestamp"), key_text("key").alias("key"))


def latency_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch report as Spark SQL over the matched pairs, hot keys split as in every match."""
    return spark.sql(REPORT_OVER_PAIRS, matched=topic_pairs(spark, tables_dir))


def observe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of both topics, tagged with their side."""
    src = observations(source_topic(spark, tables_dir)).select(F.lit("source").alias("side"), "*")
    snk = observations(sink_topic(spark, tables_dir)).select(F.lit("sink").alias("side"), "*")
    return src.unionByName(snk)


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, extremes, mean and exact p50/p90/p99/p99.9 over all pairs."""
    stats = latency_stats(
        topic_pairs(spark, tables_dir),
        (),
        (0.5, 0.9, 0.99, 0.999),
        with_min=True,
        with_max=True,
        with_negative=True,
    )
    return stats.select(
        "pairs", "negative_pairs", "min_ms", "max_ms", "mean_ms", "p50_ms", "p90_ms", "p99_ms", "p999_ms"
    )


def latency_by_sink_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency statistics per sink topic, to compare pipelines under test."""
    stats = latency_stats(topic_pairs(spark, tables_dir), ["sink_topic"], (0.5, 0.9, 0.99), with_max=True)
    return stats.select("sink_topic", "pairs", "mean_ms", "max_ms", "p50_ms", "p90_ms", "p99_ms")


def latency_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs, mean and exact p50/p99 per UTC hour of sink arrival and sink topic."""
    pairs = topic_pairs(spark, tables_dir).withColumn("window_start", hour_of("sink_ts"))
    stats = latency_stats(pairs, ["window_start", "sink_topic"])
    return stats.select("window_start", "sink_topic", "pairs", "mean_ms", "p50_ms", "p99_ms")


def latency_by_sink_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sink topic partition: pairs, negatives, minimum and exact p50/p99,
    to expose clock skew and hot partitions."""
    stats = latency_stats(
        topic_pairs(spark, tables_dir),
        ["sink_topic", "sink_partition"],
        with_mean=False,
        with_min=True,
        with_negative=True,
    )
    return stats.select("sink_topic", "sink_partition", "pairs", "negative_pairs", "min_ms", "p50_ms", "p99_ms")


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs per sink topic and decimal order of magnitude of latency."""
    pairs = topic_pairs(spark, tables_dir).withColumn("bucket", magnitude_bucket("latency"))
    return pairs.groupBy("sink_topic", "bucket").agg(F.count(F.lit(1)).alias("pairs"))


def latency_top_slowest(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k slowest pairs, ranked.  A per-partition top-k followed by one
    merge of k rows per partition; the pairs are never sorted as a whole."""
    order = [
        F.desc("latency"),
        F.asc("source_topic"),
        F.asc("source_partition"),
        F.asc("source_offset"),
        F.asc("sink_topic"),
        F.asc("sink_partition"),
        F.asc("sink_offset"),
    ]
    top = topic_pairs(spark, tables_dir).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "rank", "key", "latency", "source_ts", "sink_ts", "sink_topic", "sink_partition", "sink_offset"
    )


def sla_breach_by_window(spark: SparkSession, tables_dir: str, bound_ms: int = 2000) -> DataFrame:
    """Share of pairs slower than ``bound_ms`` per hour of sink arrival and sink topic."""
    pairs = topic_pairs(spark, tables_dir).withColumn("window_start", hour_of("sink_ts"))
    breach = F.when(F.col("latency") > F.lit(bound_ms), 1).otherwise(0)
    return (
        pairs.groupBy("window_start", "sink_topic")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum(breach).cast("long").alias("breaches"))
        .withColumn("breach_share", F.col("breaches") / F.col("pairs"))
    )


def latency_anomaly_hours(spark: SparkSession, tables_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Hours whose mean latency on a sink topic exceeds the topic's mean of
    hourly means by more than ``sigmas`` population standard deviations."""
    return anomaly.anomalous_hours(anomaly.hourly_means(topic_pairs(spark, tables_dir)), sigmas)


def latency_changepoints(
    spark: SparkSession, tables_dir: str, width_minutes: int = 10, span: int = 6, min_z: float = 4.0
) -> DataFrame:
    """Moments where a sink topic's latency level shifts, from its series of
    ``width_minutes`` buckets of sink arrival."""
    series = anomaly.bucket_means(topic_pairs(spark, tables_dir), width_minutes * 60_000_000)
    return anomaly.level_shifts(series, span, min_z)


def latency_forecast(spark: SparkSession, tables_dir: str, horizon_hours: int = 6) -> DataFrame:
    """Linear-trend forecast of each sink topic's hourly mean latency."""
    hourly = anomaly.hourly_means(topic_pairs(spark, tables_dir))
    return anomaly.linear_forecast(hourly, horizon_hours)


def approx_latency_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p99 per sink topic from a mergeable quantile sketch;
    the rank error is at most pairs / ``accuracy``."""
    pairs = topic_pairs(spark, tables_dir)
    return pairs.groupBy("sink_topic").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx("latency", [0.5, 0.99], accuracy).alias("_q"),
    ).select("sink_topic", "pairs", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms"))


def hourly_latency_sketches(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """(window_start, sink_topic, pairs, sketch): a KLL sketch of latency per
    UTC hour of sink arrival and sink topic, for dashboards that merge hours."""
    pairs = topic_pairs(spark, tables_dir).withColumn("window_start", floor_time("sink_ts", MICROS_PER_HOUR))
    return latency_sketches(pairs, ["window_start", "sink_topic"], k)


def approx_percentiles_by_window(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """Approximate hourly p99 per sink topic, read from mergeable hourly KLL
    sketches (``hourly_latency_sketches``; roll them up with
    ``operators.latency.merge_latency_sketches``)."""
    sketches = hourly_latency_sketches(spark, tables_dir, k)
    return sketches.select("window_start", "sink_topic", "pairs", sketch_quantile("sketch", 0.99).alias("p99_ms"))


def approx_percentiles_by_day(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """Approximate daily p50/p99 per sink topic, merged from the hourly
    sketches rather than recomputed from pairs."""
    hourly = hourly_latency_sketches(spark, tables_dir, k).withColumn("day", utc_day("window_start"))
    daily = merge_latency_sketches(hourly, ["day", "sink_topic"])
    return daily.select(
        "day",
        "sink_topic",
        "pairs",
        sketch_quantile("sketch", 0.5).alias("p50_ms"),
        sketch_quantile("sketch", 0.99).alias("p99_ms"),
    )


def payload_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose sink payload bytes differ from the source payload (two nulls
    are equal; a null and a non-null differ)."""
    pairs = topic_pairs(spark, tables_dir, with_values=True)
    return pairs.where(~F.col("source_value").eqNullSafe(F.col("sink_value"))).select(
        "key",
        "source_topic",
        "source_partition",
        "source_offset",
        "sink_topic",
        "sink_partition",
        "sink_offset",
        key_text("source_value").alias("source_value"),
        key_text("sink_value").alias("sink_value"),
    )
