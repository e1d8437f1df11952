"""Live experiments of a few seconds; the run settings are made up."""

import tempfile

import pytest

from lagscope.plans import experiments, runs
from lagscope.streaming.experiment import measure_step

RUNS = (
    "run_id long, pipeline string, sink_topic string, source_topic string, key_prefix string, rows long, rows_per_second int, partitions int, seconds int, "
    "code1_min int, code1_max int, code2_values array<string>, null_fraction double, started_at timestamp, stopped_at timestamp, notes string"
)


def settings(run_id, rows, rate, seconds, prefix=None, partitions=1):
    return (run_id, "p", "out", f"in.{run_id}", prefix, rows, rate, partitions, seconds, 100, 199, ["on", "off", "idle"], 0.1, None, None, None)


@pytest.fixture
def tables(spark):
    def write(*rows):
        base = tempfile.mkdtemp(prefix="lagscope-tables-")
        spark.createDataFrame(rows, RUNS).write.parquet(f"{base}/bench_runs.parquet")
        return base

    return write


def test_runs_end_after_rows_or_seconds(spark, tables):
    base = tables(settings(1, 100, 10, 6), settings(2, 35, 10, 60, "r-", 4), settings(3, 100, 10, 0))
    got = runs.job_generate(spark, base, speed=2).collect()
    assert sorted((r.run_id, r.id, r.key) for r in got) == [(1, i, f"{i}") for i in range(60)] + [(2, i, f"r-{i}") for i in range(35)]
    for r in got:
        code, _, status = r.value.partition("-")
        assert 100 <= int(code) <= 199 and status in ("", ["on", "off", "idle"][r.id % 3])


def test_a_whole_run_end_to_end(spark, tables):
    series = experiments.job_end_to_end(spark, tables(settings(1, 40, 10, 3), settings(2, 400, 10, 40))).collect()
    assert sum(r.samples for r in series) == 30 and all(r.avg_latency >= 0 for r in series)


def test_a_relay_that_falls_behind_is_not_sustained(spark):
    run = dict(zip([c.split()[0] for c in RUNS.split(", ")], settings(1, 750, 50, 15)))
    for options, sustained in (({}, True), ({"max_files": 1, "trigger": "1200 milliseconds"}, False)):
        step = measure_step(spark, tempfile.mkdtemp(prefix="lagscope-step-"), run, bound_ms=60_000, **options)
        assert (step["pairs"], step["sustained"]) == (750, sustained), step
