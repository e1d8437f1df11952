"""Jobs that relate messages to the benchmark runs that produced them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.functions.columns import MICROS_PER_MINUTE, exact_percentiles
from lagscope.functions.payload import payload_fields
from lagscope.operators import runs as R
from lagscope.operators import workload as W
from lagscope.operators.latency import latency_counts, latency_stats
from lagscope.operators.matching import match_pairs
from lagscope.operators.regression import compare_with_previous
from lagscope.plans.tables import sink_topic, source_topic, table
from lagscope.sources.storage import new_work_dir
from lagscope.streaming.generate import publish_runs


def bench_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "bench_runs")


def attributed_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row with the run_id of the run that produced it."""
    return R.attribute(source_topic(spark, tables_dir), bench_runs(spark, tables_dir))


def attribute_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every source row and its run (null when none)."""
    return attributed_source(spark, tables_dir).select("topic", "partition", "offset", "run_id")


def run_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs, each carrying the run of its source row."""
    return match_pairs(attributed_source(spark, tables_dir), sink_topic(spark, tables_dir), source_extra=["run_id"])


def latency_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benchmark run: source rows, pairs and exact p50/p99 latency."""
    runs = bench_runs(spark, tables_dir)
    owned = attributed_source(spark, tables_dir).where(F.col("run_id").isNotNull())
    rows = owned.groupBy("run_id").agg(F.count(F.lit(1)).alias("source_rows"))
    pairs = match_pairs(owned, sink_topic(spark, tables_dir), source_extra=["run_id"])
    stats = latency_stats(pairs, ["run_id"], with_mean=False)
    return (
        runs.select("run_id", "pipeline")
        .join(rows, "run_id", "left")
        .join(stats, "run_id", "left")
        .select(
            "run_id",
            "pipeline",
            F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
            F.coalesce("pairs", F.lit(0)).alias("pairs"),
            "p50_ms",
            "p99_ms",
        )
    )


def latency_by_run_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs, mean and exact p50/p99 per run and whole minute since the run
    started (by the source row's timestamp), to tell warm-up from steady
    state."""
    starts = bench_runs(spark, tables_dir).select("run_id", F.col("started_at").alias("_run_start"))
    pairs = run_pairs(spark, tables_dir).where(F.col("run_id").isNotNull()).join(starts, "run_id")
    since = F.unix_micros("source_ts") - F.unix_micros("_run_start")
    pairs = pairs.withColumn("minute_of_run", F.call_function("div", since, F.lit(60_000_000)))
    stats = latency_stats(pairs, ["run_id", "minute_of_run"])
    return stats.select("run_id", "minute_of_run", "pairs", "mean_ms", "p50_ms", "p99_ms")


def job_regression_check(spark: SparkSession, tables_dir: str, redraws: int = 2000) -> DataFrame:
    """Each run's p99 latency against that of the previous run with its
    pipeline and rate, with the bounds that chance keeps, to judge a change."""
    minute = F.call_function("div", F.unix_micros("source_ts"), F.lit(MICROS_PER_MINUTE))
    pairs = run_pairs(spark, tables_dir).where(F.col("run_id").isNotNull()).withColumn("minute", minute)
    kept = new_work_dir(spark, "run-latencies")
    latency_counts(pairs, ["run_id", "minute"]).write.parquet(kept)  # the redraws read them several times
    return compare_with_previous(spark.read.parquet(kept), bench_runs(spark, tables_dir), redraws)


def _rate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = bench_runs(spark, tables_dir).where(F.col("pipeline").isNotNull()).select("run_id", "pipeline", "rows_per_second")
    return run_pairs(spark, tables_dir).join(runs, "run_id")


def capacity_by_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load curve: exact p50/p99 per pipeline and configured rate."""
    counted = latency_counts(_rate_pairs(spark, tables_dir), ["pipeline", "rows_per_second", "run_id"])
    out = counted.groupBy("pipeline", "rows_per_second").agg(
        F.countDistinct("run_id").alias("runs"),
        F.sum("_n").cast("long").alias("pairs"),
        exact_percentiles("latency", [0.5, 0.99], "_n").alias("_q"),
    )
    return out.select(
        "pipeline", "rows_per_second", "runs", "pairs", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms")
    )


def saturation_rate(spark: SparkSession, tables_dir: str, bound_ms: float = 5000) -> DataFrame:
    """Per pipeline, the highest configured rate whose p99 stays within
    ``bound_ms`` and the lowest one that breaks it."""
    curve = latency_stats(_rate_pairs(spark, tables_dir), ["pipeline", "rows_per_second"], [0.99], with_mean=False)
    ok = F.col("p99_ms") <= F.lit(bound_ms)
    return curve.groupBy("pipeline").agg(
        F.max(F.when(ok, F.col("rows_per_second"))).alias("max_ok_rate"),
        F.min(F.when(~ok, F.col("rows_per_second"))).alias("min_bad_rate"),
    )


def latency_load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of run p99 against configured rate per pipeline."""
    per_run = latency_stats(_rate_pairs(spark, tables_dir), ["pipeline", "rows_per_second", "run_id"], [0.99], with_mean=False)
    x, y = F.col("rows_per_second").cast("double"), F.col("p99_ms")
    fit = per_run.groupBy("pipeline").agg(
        F.count(F.lit(1)).alias("runs"),
        F.countDistinct("rows_per_second").alias("_rates"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    )
    enough = F.col("_rates") >= 2
    return fit.select(
        "pipeline",
        "runs",
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
        F.when(enough, F.col("r2")).alias("r2"),
    )


def offered_vs_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's configured load against what its source topic received."""
    runs = bench_runs(spark, tables_dir)
    seen = (
        attributed_source(spark, tables_dir)
        .where(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("observed_rows"),
            F.countDistinct("key").alias("distinct_keys"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )
    joined = runs.join(seen, "run_id", "left")
    observed = F.coalesce(F.col("observed_rows"), F.lit(0))
    rate = F.when(F.col("seconds") != 0, observed / F.col("seconds"))
    return joined.select(
        "run_id",
        F.col("rows").alias("nominal_rows"),
        "rows_per_second",
        observed.alias("observed_rows"),
        F.coalesce(F.col("distinct_keys"), F.lit(0)).alias("distinct_keys"),
        "first_ts",
        "last_ts",
        rate.alias("observed_rate"),
        F.when(F.col("rows_per_second") != 0, rate / F.col("rows_per_second")).alias("rate_ratio"),
    )


def workload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's source payloads checked against its generator settings."""
    runs = bench_runs(spark, tables_dir)
    rows = attributed_source(spark, tables_dir).where(F.col("run_id").isNotNull() & F.col("value").isNotNull())
    f = payload_fields(F.col("value").cast("string"))
    settings = runs.select("run_id", "code1_min", "code1_max", "code2_values")
    parsed = rows.select("run_id", f["code"].alias("code"), f["code_ok"].alias("code_ok"), f["status"].alias("status")).join(
        settings, "run_id"
    )
    code = F.col("code").try_cast("long")
    agg = parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~F.col("code_ok"), 1)).alias("bad_codes"),
        F.count(F.when(F.col("code_ok") & ((code < F.col("code1_min")) | (code > F.col("code1_max"))), 1)).alias(
            "out_of_range"
        ),
        F.count(F.when(F.col("status").isNull(), 1)).alias("null_status"),
        F.count(
            F.when(F.col("status").isNotNull() & ~F.coalesce(F.array_contains("code2_values", F.col("status")), F.lit(False)), 1)
        ).alias("unknown_status"),
    )
    out = runs.select("run_id").join(agg, "run_id", "left")
    n = F.coalesce(F.col("rows"), F.lit(0))
    return out.select(
        "run_id",
        n.alias("rows"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ["bad_codes", "out_of_range", "null_status", "unknown_status"]],
        F.when(n > 0, F.col("null_status") / n).alias("null_status_share"),
    )


def generate_workload_rows(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Every run's workload rows as a batch table."""
    return W.workload_rows(bench_runs(spark, tables_dir), seed)


def job_generate(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, speed: int | None = None, work_dir: str | None = None, seed: int = 7
) -> DataFrame:
    """Published messages (run_id, id, key, value).

    Every run, or the one named by ``run_id``, is published as a stream at its
    rate, side by side with the others, to the topic folder ``<work_dir>/topic``.
    After a stop, the same ``work_dir`` continues with the next ids.  A single
    run takes its own time.  All of them together go ``speed`` times as fast,
    by default 600: what takes two hours live is done in a dozen batches.
    """
    runs = [row.asDict() for row in bench_runs(spark, tables_dir).orderBy("run_id").collect() if run_id in (None, row.run_id)]
    if not runs:
        raise ValueError(f"no run {run_id}")
    base = work_dir or new_work_dir(spark, "generate")
    publish_runs(spark, runs, f"{base}/checkpoint", topic_path=f"{base}/topic", seed=seed, speed=speed or (600 if run_id is None else 1))
    published = spark.read.schema("key binary, value binary, run_id long, id long").parquet(f"{base}/topic")
    return published.select("run_id", "id", *[F.col(c).cast("string").alias(c) for c in ("key", "value")])


def loss_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery accounting per benchmark run: source rows and keys of the run,
    how many of its keys reached a sink topic, were lost or arrived more than
    once, and the pairs they form.  Sink rows are counted per key over all
    sink topics; both sides are aggregated per key before they are joined."""
    runs = bench_runs(spark, tables_dir)
    owned = attributed_source(spark, tables_dir).where(F.col("run_id").isNotNull() & F.col("key").isNotNull())
    per_key = owned.groupBy("run_id", "key").agg(F.count(F.lit(1)).alias("_m"))
    sinks = sink_topic(spark, tables_dir).where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_key.join(sinks, "key", "left").withColumn("_n", F.coalesce(F.col("_n"), F.lit(0)))
    agg = joined.groupBy("run_id").agg(
        F.sum("_m").cast("long").alias("source_rows"),
        F.count(F.lit(1)).alias("source_keys"),
        F.count(F.when(F.col("_n") > 0, 1)).alias("matched_keys"),
        F.count(F.when(F.col("_n") == 0, 1)).alias("lost_keys"),
        F.count(F.when(F.col("_n") >= 2, 1)).alias("redelivered_keys"),
        F.sum(F.col("_m") * F.col("_n")).cast("long").alias("pairs"),
    )
    out = runs.select("run_id", "pipeline").join(agg, "run_id", "left")
    counts = ["source_rows", "source_keys", "matched_keys", "lost_keys", "redelivered_keys", "pairs"]
    return out.select(
        "run_id",
        "pipeline",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts],
        F.when(F.col("source_keys") > 0, F.col("lost_keys") / F.col("source_keys")).alias("lost_share"),
    )


def relay_missing(spark: SparkSession, tables_dir: str, pipeline: str = "lake_append") -> DataFrame:
    """Source messages of runs measured through ``pipeline`` whose key never
    reached the relay table."""
    runs = bench_runs(spark, tables_dir)
    measured = runs.where(F.col("pipeline") == pipeline).select("run_id")
    rows = attributed_source(spark, tables_dir).where(F.col("key").isNotNull()).join(measured, "run_id", "left_semi")
    relay = table(spark, tables_dir, "relay_rows").where(F.col("id").isNotNull()).select(F.col("id").alias("key"))
    return rows.join(relay, "key", "left_anti").select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"), "run_id"
    )
