"""Jobs that compare the pipelines under test: order, backlog, losses over time and head-to-head latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagscope.functions.columns import MICROS_PER_MINUTE, exact_percentiles, floor_time, micros_between
from lagscope.operators import flow
from lagscope.operators.latency import latency_counts
from lagscope.operators.matching import match_pairs
from lagscope.plans.runs import attributed_source, bench_runs
from lagscope.plans.tables import sink_topic, source_topic


def delivery_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sink topic: first deliveries, those overtaken by a later message of
    the same source partition, and the largest offset difference overtaken by."""
    return flow.delivery_order(source_topic(spark, tables_dir), sink_topic(spark, tables_dir))


def inflight_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages each sink topic's pipeline held at once: the peak of every
    minute with a change, and how many it passed on to the next minute."""
    return flow.inflight(source_topic(spark, tables_dir), sink_topic(spark, tables_dir))


def loss_by_sink_topic(spark: SparkSession, tables_dir: str, late_ms: int = 5000) -> DataFrame:
    """Source rows, lost rows and rows delivered more than ``late_ms`` late,
    per sink topic of the run that wrote them and minute of writing."""
    runs = bench_runs(spark, tables_dir).where(F.col("sink_topic").isNotNull()).select("run_id", "sink_topic")
    rows = attributed_source(spark, tables_dir).where(F.col("key").isNotNull()).join(runs, "run_id")
    # Copies of a key in one microsecond share their fate, so repeats are counted before they move.
    written = rows.groupBy("sink_topic", "key", "timestamp").agg(F.count(F.lit(1)).alias("_n"))
    arrived = sink_topic(spark, tables_dir).where(F.col("key").isNotNull()).groupBy(F.col("topic").alias("sink_topic"), "key")
    joined = written.join(arrived.agg(F.min("timestamp").alias("_arrived")), ["sink_topic", "key"], "left")
    late = micros_between("timestamp", "_arrived") > late_ms * 1000

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    return joined.groupBy("sink_topic", floor_time("timestamp", MICROS_PER_MINUTE).alias("minute_start")).agg(
        F.sum("_n").alias("source_rows"), rows_where(F.col("_arrived").isNull()).alias("lost_rows"), rows_where(late).alias("late_rows")
    )


def job_compare_relays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two pipelines at every rate both were run at: exact p99 of each,
    the share of message pairs in which the second is faster (ties count
    half), and the share of source rows that each lost."""
    group = ["rows_per_second", "pipeline"]
    runs = bench_runs(spark, tables_dir).where(F.col("pipeline").isNotNull()).select("run_id", *group)
    rows = attributed_source(spark, tables_dir).where(F.col("key").isNotNull()).join(runs, "run_id")
    sink = sink_topic(spark, tables_dir)
    counts = latency_counts(match_pairs(rows, sink, source_extra=group), group)
    p99 = counts.groupBy(*group).agg(exact_percentiles("latency", [0.99], "_n")[0].alias("p99"), F.sum("_n").alias("pairs"))

    written = rows.groupBy(*group, "key").agg(F.count(F.lit(1)).alias("_n"))
    seen = sink.where(F.col("key").isNotNull()).select("key").distinct().withColumn("_seen", F.lit(1))
    lost = written.join(seen, "key", "left").groupBy(*group)
    lost = lost.agg((F.sum(F.when(F.col("_seen").isNull(), F.col("_n")).otherwise(0)) / F.sum("_n")).alias("lost"))
    each = p99.join(lost, group)

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("rows_per_second", *[F.col(c).alias(name if c == "pipeline" else f"{name}_{c}") for c in df.columns if c != "rows_per_second"])

    both = side(each, "a").join(side(each, "b"), "rows_per_second").where("a < b")
    # A running total of b over the latencies of both tells how often b is faster, without comparing them one by one.
    marks = side(counts, "a").join(both.select("rows_per_second", "a", "b"), ["rows_per_second", "a"])
    ours = marks.select("rows_per_second", "a", "b", F.col("a_latency").alias("latency"), F.col("a__n").alias("_a"), F.lit(0).alias("_b"))
    marks = side(counts, "b").join(both.select("rows_per_second", "a", "b"), ["rows_per_second", "b"])
    theirs = marks.select("rows_per_second", "a", "b", F.col("b_latency").alias("latency"), F.lit(0).alias("_a"), F.col("b__n").alias("_b"))
    merged = ours.union(theirs).groupBy("rows_per_second", "a", "b", "latency").agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    order = Window.partitionBy("rows_per_second", "a", "b").orderBy("latency").rowsBetween(Window.unboundedPreceding, 0)
    merged = merged.withColumn("_faster", F.sum("_b").over(order) - F.col("_b") / 2)
    wins = merged.groupBy("rows_per_second", "a", "b").agg(F.sum(F.col("_a") * F.col("_faster")).alias("_wins"))
    share = F.col("_wins") / (F.col("a_pairs").cast("double") * F.col("b_pairs"))
    return both.join(wins, ["rows_per_second", "a", "b"]).select(
        "rows_per_second", "a", "b", F.col("a_p99").alias("a_p99_ms"), F.col("b_p99").alias("b_p99_ms"),
        share.alias("b_faster_share"), F.col("a_lost").alias("a_lost_share"), F.col("b_lost").alias("b_lost_share"),
    )
