"""Pair matching, latency arithmetic and latency statistics."""

import itertools
import random

import pytest


from lagscope.operators.latency import latency_stats, magnitude_bucket
from lagscope.operators.matching import match_pairs
from lagscope.operators.skew import SkewPolicy
from lagscope.plans.latency import latency_report
from tests.rows import edge_sides, topic_rows


def test_edge_latencies(spark):
    src, snk = edge_sides(spark)
    got = sorted((r.key, r.latency) for r in match_pairs(src, snk).collect())
    assert got == sorted(
        [("a", 250), ("b", 0), ("c", 1), ("d", -1), ("e", 100), ("e", 300), ("f", 50), ("f", 70), ("f", 40), ("f", 60)]
    )


def test_edge_report_and_stats(spark):
    src, snk = edge_sides(spark)
    pairs = match_pairs(src, snk)
    assert latency_report(pairs).collect()[0].p50_p99_ms == [55.0, 295.5]
    stats = latency_stats(pairs, (), (0.5,), with_min=True, with_max=True, with_negative=True).collect()[0]
    assert (stats.pairs, stats.negative_pairs, stats.min_ms, stats.max_ms) == (10, 1, -1, 300)
    assert stats.mean_ms == 87.0


def test_report_example_and_empty(spark):
    rows = [("k", "1", "in", 0, i, 0) for i in range(1)]
    sinks = [("k", "1", "out", 0, i, us * 1000) for i, us in enumerate([10, 20, 30, 100])]
    pairs = match_pairs(topic_rows(spark, rows), topic_rows(spark, sinks))
    assert latency_report(pairs).collect()[0].p50_p99_ms == pytest.approx([25.0, 97.9])
    empty = match_pairs(topic_rows(spark, rows), topic_rows(spark, [("z", "1", "out", 0, 0, 0)]))
    out = latency_report(empty).collect()
    assert len(out) == 1 and out[0].p50_p99_ms is None


def test_invalid_utf8_keys_stay_distinct(spark):
    src = topic_rows(spark, [(b"\xff\xfe1", "1", "in", 0, 0, 0), (b"\xff\xfd1", "1", "in", 0, 1, 0)])
    snk = topic_rows(spark, [(b"\xff\xfe1", "1", "out", 0, 0, 5000)])
    got = match_pairs(src, snk).select("source_offset", "latency").collect()
    assert [(r.source_offset, r.latency) for r in got] == [(0, 5)]


def test_salted_join_equals_brute_force(spark):
    rng = random.Random(3)
    src, snk = [], []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(400)}"
        src.append((key, "1", "in", i % 4, i, rng.randrange(10**9)))
    for i in range(2000):
        key = "hot" if i % 5 == 0 else ("both" if i % 7 == 0 else f"k{rng.randrange(400)}")
        snk.append((key, "1", "out", i % 3, i, rng.randrange(10**9)))
    src.append(("both", "1", "in", 0, 99999, 5))
    policy = SkewPolicy(hot_share=0.01, partitions=64, min_split_rows=1, min_split_bytes=0)
    got = match_pairs(topic_rows(spark, src), topic_rows(spark, snk), skew=policy)
    assert "_salt_left" in "".join(str(x) for x in got._jdf.queryExecution().analyzed().toString())
    expect = sorted(
        (a[0], a[4], b[4], (b[5] - a[5]) // 1000 if b[5] >= a[5] else -((a[5] - b[5]) // 1000))
        for a, b in itertools.product(src, snk)
        if a[0] == b[0]
    )
    rows = sorted((r.key, r.source_offset, r.sink_offset, r.latency) for r in got.collect())
    assert rows == expect


def test_magnitude_buckets(spark):
    df = spark.createDataFrame([(v,) for v in [-5, 0, 1, 9, 10, 99, 100, 123456]], "latency long")
    got = [r.b for r in df.select(magnitude_bucket("latency").alias("b")).collect()]
    assert got == [-1, 0, 1, 1, 2, 2, 3, 6]


def test_pairs_plan_has_no_python_or_cartesian(spark, sf0001):
    from lagscope.plans.latency import latency_by_sink_topic

    plan = latency_by_sink_topic(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
    scan = latency_by_sink_topic(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "value" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_salted_join_on_tables_equals_plain_join(spark, sf001):
    from lagscope.plans.tables import sink_topic, source_topic

    src, snk = source_topic(spark, sf001), sink_topic(spark, sf001)
    forced = SkewPolicy(hot_share=0.001, partitions=200, min_split_rows=1, min_split_bytes=0)
    salted = match_pairs(src, snk, skew=forced)
    plain = match_pairs(src, snk, skew=None)
    assert "_salt_left" in salted._jdf.queryExecution().analyzed().toString()
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain).count() == 0
