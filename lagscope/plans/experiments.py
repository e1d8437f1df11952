"""Live experiments driven by the benchmark run settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagscope.plans.samples import average_over_time
from lagscope.plans.tables import table
from lagscope.sources.storage import new_work_dir
from lagscope.streaming.experiment import LivePipeline, ramp_rates

_RUN_FIELDS = [
    "run_id", "source_topic", "key_prefix", "rows", "rows_per_second", "partitions", "seconds",
    "code1_min", "code1_max", "code2_values", "null_fraction",
]


def _runs(spark: SparkSession, tables_dir: str) -> list[dict]:
    """Run settings, one dict per benchmark run (the settings table is small:
    one row per run, and each run becomes one rate source of the producer).

    Runs without a key prefix get ``<run_id>-``: with bare ids as keys, runs
    produced side by side would match each other's messages."""
    rows = table(spark, tables_dir, "bench_runs").select(*_RUN_FIELDS).orderBy("run_id").collect()
    runs = [r.asDict() for r in rows]
    for run in runs:
        if run["key_prefix"] is None:
            run["key_prefix"] = f"{run['run_id']}-"
    return runs


def job_end_to_end(spark: SparkSession, tables_dir: str, run_id: int | None = None, width_seconds: int = 1) -> DataFrame:
    """Produce one run's workload live for its whole configured length, relay
    it topic -> table -> topic, monitor latencies as they flow and return the
    dashboard series: samples and average latency per ``width_seconds`` bucket
    of write time.  Without ``run_id`` it is the shortest run."""
    runs = [r for r in _runs(spark, tables_dir) if run_id is None or r["run_id"] == run_id]
    run = min(runs, key=lambda r: (r["seconds"], r["run_id"]))
    live = LivePipeline(spark, new_work_dir(spark, "end-to-end"))
    live.run([run])
    return average_over_time(live.samples(), width_seconds * 1_000_000)


def rate_ramp_search(
    spark: SparkSession, tables_dir: str, bound_ms: float = 5000.0, seconds_per_step: float = 15.0
) -> DataFrame:
    """Raise the producer rate through the configured rates of the benchmark
    runs, ascending, against a fresh relay each step, until one is not
    sustained: p99 latency exceeds ``bound_ms``, a backlog keeps growing or the
    producer falls behind.  One row per step; the highest sustained rate is
    the answer.  ``backlog_growth`` is in messages a second."""
    runs = _runs(spark, tables_dir)
    template = min(runs, key=lambda r: (r["rows_per_second"], r["run_id"]))
    rates = [r["rows_per_second"] for r in runs]
    steps = ramp_rates(spark, new_work_dir(spark, "ramp"), template, rates, bound_ms, seconds_per_step)
    schema = "step int, rows_per_second int, pairs long, p50_ms double, p99_ms double, backlog_growth double, sustained boolean"
    return spark.createDataFrame(steps, schema)
