"""Runs compared with earlier ones against redraws made by plain numpy; the latencies are made up."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lagscope.operators.regression import compare_with_previous, weighted_percentile
from lagscope.plans import runs


def test_bounds_hold_for_other_redraws(spark):
    rng = np.random.default_rng(1)
    latencies = {run: {m: (rng.gamma(3, 100 + 40 * (run == 3), 50) + rng.integers(0, 300)).astype(int) for m in range(30)} for run in (1, 2, 3, 4)}
    rows = [(run, m, int(v), 1) for run, minutes in latencies.items() for m, values in minutes.items() for v in values]
    counts = spark.createDataFrame(rows, "run_id long, minute long, latency long, _n long").groupBy("run_id", "minute", "latency").agg(F.sum("_n").alias("_n"))
    start = dt.datetime(2026, 3, 1)
    settings = [(1, "p", 100, start), (3, "p", 100, start + dt.timedelta(1)), (2, "p", 100, start), (4, None, 100, start), (5, "p", 100, start), (6, "p", 200, start)]
    found = compare_with_previous(counts, spark.createDataFrame(settings, "run_id long, pipeline string, rows_per_second int, started_at timestamp")).collect()
    assert {(r.run_id, r.base_run_id) for r in found} == {(2, 1), (3, 2)}

    def redraw(run):
        minutes = list(latencies[run].values())
        return np.percentile(np.concatenate([minutes[i] for i in rng.integers(0, 30, 30)]), 99)

    for r in found:
        assert r.p99_ms == pytest.approx(np.percentile(np.concatenate(list(latencies[r.run_id].values())), 99))
        others = np.array([redraw(r.run_id) - redraw(r.base_run_id) for _ in range(4000)])
        assert np.mean(others < r.low_ms) <= 0.04 and np.mean(others <= r.low_ms) >= 0.01
        assert np.mean(others > r.high_ms) <= 0.04 and np.mean(others >= r.high_ms) >= 0.01


def test_weighted_percentile_interpolates():
    assert weighted_percentile(np.array([1, 5, 9]), np.array([2, 0, 1]), 0.75) == np.percentile([1, 1, 9], 75)


def test_tails_are_those_of_the_run_report(spark, sf0001):
    found = runs.job_regression_check(spark, sf0001, redraws=40).collect()
    tails = {r.run_id: r.p99_ms for r in runs.latency_by_run(spark, sf0001).collect()}
    assert found and all(r.p99_ms == tails[r.run_id] and r.base_p99_ms == tails[r.base_run_id] and r.low_ms <= r.high_ms for r in found)
