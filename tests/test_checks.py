"""Envelope checks, delivery accounting, runs, payloads, generator and sketches."""

import datetime as dt

from pyspark.sql import functions as F

from lagscope.functions.payload import payload_fields
from lagscope.operators import delivery, envelopes, runs, sketches, skew, workload
from lagscope.plans.delivery import hot_keys
from tests.rows import edge_sides, topic_rows


def test_late_rows_across_chunks(spark):
    rows = [("k", "1", "t", 0, off, us) for off, us in [(0, 100), (1, 50), (5, 300), (9, 200), (10, 400), (12, 250)]]
    df = topic_rows(spark, rows)
    late = envelopes.late_rows(df, ["topic", "partition"], chunk=4)
    got = sorted((r.offset, r.lateness_ms) for r in late.collect())
    assert got == [(1, 0), (9, 0), (12, 0)]
    ms = topic_rows(spark, [("k", "1", "t", 0, 0, 5_000_000), ("k", "1", "t", 0, 7, 1_000_000)])
    assert [r.lateness_ms for r in envelopes.late_rows(ms, ["topic", "partition"], chunk=4).collect()] == [4000]


def test_ordered_scans_use_more_tasks_for_larger_input(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/source_topic.parquet")
    few, many = (skew.spread(rows, ["topic", "offset"], size) for size in (1 << 40, 1 << 12))
    assert few.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) < many.rdd.getNumPartitions()
    for scan in (envelopes.late_rows, envelopes.offset_gaps):
        assert "REPARTITION_BY_NUM" in scan(rows, ["topic", "partition"])._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in envelopes.envelope_validation(rows, ["topic"])._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_share_a_topic_with_many_rare_ones(spark, tmp_path):
    keys = ["hot"] * 20 + ["warm"] * 10 + [f"rare-{i}" for i in range(968)] + [None] * 2
    topic_rows(spark, [(k, "1", "t", 0, i, 0) for i, k in enumerate(keys)]).write.parquet(f"{tmp_path}/source_topic.parquet")
    topic_rows(spark, [("only", "1", "u", 0, 0, 0)]).write.parquet(f"{tmp_path}/sink_topic.parquet")
    found = hot_keys(spark, str(tmp_path))
    assert sorted((r.side, r.key, r.rows, r.share) for r in found.collect()) == [("sink", "only", 1, 1.0), ("source", "hot", 20, 0.02), ("source", "warm", 10, 0.01)]
    # Rare keys are left out before keys are counted one by one.
    assert "_slot" in found._jdf.queryExecution().optimizedPlan().toString()


def test_offset_gaps_across_chunks(spark):
    offsets = [0, 1, 2, 5, 5, 6, 15, 16, 40]
    df = topic_rows(spark, [("k", "1", "t", 0, o, 0) for o in offsets] + [("k", "1", "t", 1, 3, 0)])
    gaps = envelopes.offset_gaps(df, ["topic", "partition"], chunk=4)
    got = sorted((r.partition, r.gap_start, r.gap_end, r.missing) for r in gaps.collect())
    assert got == [(0, 3, 4, 2), (0, 7, 14, 8), (0, 17, 39, 23)]


def test_delivery_ledger_laws(spark):
    src, snk = edge_sides(spark)
    row = delivery.delivery_counts(delivery.key_ledger(src, snk)).collect()[0]
    assert row.matched_keys + row.lost_keys == row.source_keys
    assert row.matched_keys + row.sink_only_keys == row.sink_keys
    assert (row.pairs, row.lost_keys, row.sink_only_keys, row.source_null_keys, row.sink_null_keys) == (10, 1, 1, 1, 1)
    mult = delivery.key_multiplicity(delivery.key_ledger(src, snk))
    assert mult.agg(F.sum("pairs")).collect()[0][0] == 10


def test_payload_fields(spark):
    # Payloads made up for the test, covering the malformed shapes.
    cases = ["150-online", "150", "-idle", "150-", "x12-busy", " 150-busy", "", "150-待機|" + "z" * 300, "1234567890-a"]
    df = spark.createDataFrame([(c,) for c in cases], "value string")
    f = payload_fields(F.col("value"))
    got = [(r.code, r.status, r.valid, r.filler) for r in df.select(f["code"].alias("code"), f["status"].alias("status"), f["valid"].alias("valid"), f["has_filler"].alias("filler")).collect()]
    assert got == [
        ("150", "online", True, False),
        ("150", None, True, False),
        ("", "idle", False, False),
        ("150", "", False, False),
        ("x12", "busy", False, False),
        (" 150", "busy", False, False),
        ("", None, False, False),
        ("150", "待機", True, True),
        ("1234567890", "a", False, False),
    ]


def test_run_attribution_ties_and_stops(spark):
    utc = dt.timezone.utc
    schema = "run_id long, source_topic string, started_at timestamp, stopped_at timestamp"
    run_rows = [
        (1, "t", dt.datetime(2026, 1, 1, 0, 0, tzinfo=utc), dt.datetime(2026, 1, 1, 1, 0, tzinfo=utc)),
        (2, "t", dt.datetime(2026, 1, 1, 0, 0, tzinfo=utc), dt.datetime(2026, 1, 1, 0, 30, tzinfo=utc)),
        (3, "t", dt.datetime(2026, 1, 3, 0, 0, tzinfo=utc), None),
        (4, "u", dt.datetime(2026, 1, 1, 0, 0, tzinfo=utc), None),
    ]
    bench = spark.createDataFrame(run_rows, schema)
    base = int(dt.datetime(2026, 1, 1, tzinfo=utc).timestamp() * 1e6)
    minute = 60_000_000
    rows = topic_rows(
        spark,
        [
            ("a", "1", "t", 0, 0, base - 1),
            ("b", "1", "t", 0, 1, base + 10 * minute),
            ("c", "1", "t", 0, 2, base + 45 * minute),
            ("d", "1", "t", 0, 3, base + 3 * 24 * 60 * minute),
            ("e", "1", "u", 0, 4, base + 9 * 24 * 60 * minute),
            ("f", "1", "v", 0, 5, base),
        ],
    )
    got = dict((r.offset, r.run_id) for r in runs.attribute(rows, bench).collect())
    assert got == {0: None, 1: 2, 2: None, 3: 3, 4: 4, 5: None}


def test_workload_generator_properties(spark):
    bench = spark.createDataFrame(
        [(1, "p-", 200_000, 100, 200, ["x", "y", "z"], 0.2), (2, None, 3, 0, 0, ["solo"], 0.0)],
        "run_id long, key_prefix string, rows long, code1_min int, code1_max int, code2_values array<string>, null_fraction double",
    )
    rows = workload.workload_rows(bench, seed=5, chunk_rows=7_000)
    stats = rows.where("run_id = 1").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("ids"), F.min("code1").alias("lo"),
        F.max("code1").alias("hi"), F.avg(F.col("code2").isNull().cast("int")).alias("nulls"),
    ).collect()[0]
    assert (stats.n, stats.ids, stats.lo, stats.hi) == (200_000, 200_000, 100, 200)
    assert abs(stats.nulls - 0.2) < 0.01
    counts = [r["count"] for r in rows.where("run_id = 1").groupBy("code1").count().collect()]
    assert len(counts) == 101 and max(abs(c - 200_000 / 101) for c in counts) < 0.2 * 200_000 / 101
    cycle = rows.where("run_id = 1 and code2 is not null and id < 30").orderBy("id").collect()
    assert all(r.code2 == ["x", "y", "z"][r.id % 3] for r in cycle)
    again = workload.workload_rows(bench.repartition(5), seed=5, chunk_rows=1_000)
    assert rows.exceptAll(again).count() == 0 and again.exceptAll(rows).count() == 0
    assert sorted((r.id, r.code1, r.code2) for r in rows.where("run_id = 2").collect()) == [(0, 0, "solo"), (1, 0, "solo"), (2, 0, "solo")]


def test_heavy_hitter_bounds(spark):
    rows = [("hot", "1", "t", i % 3, i, 0) for i in range(3000)]
    rows += [(f"k{i % 700}", "1", "t", i % 3, 10_000 + i, 0) for i in range(7000)]
    rows += [(None, "1", "t", 0, 50_000 + i, 0) for i in range(500)]
    df = topic_rows(spark, rows).repartition(6)
    hits = sketches.heavy_hitters(df.select("topic", "key"), ["topic"], min_share=0.01, counters=50)
    got = {bytes(r.key): r.est_rows for r in hits.collect()}
    total = len(rows)
    assert set(got) >= {b"hot"}
    assert 3000 <= got[b"hot"] <= 3000 + total / 51
    for key, est in got.items():
        true = 3000 if key == b"hot" else 10
        assert true >= 0.005 * total and true <= est <= true + total / 51


def test_envelope_validation_counts(spark):
    # Keys and payloads made up for the test: a copy, a tombstone, a null key
    # and a key that is not UTF-8, spread over offset chunks.
    rows = [
        ("a", "1", "t", 0, 0, 100),
        ("a", "1", "t", 0, 0, 100),
        (None, "1", "t", 0, 1, 50),
        ("b", None, "t", 0, 5, 300),
        (b"\xff\xfe", "1", "t", 0, 9, 200),
        ("c", "1", "t", 1, 9, 10),
        ("c", "1", "t", 1, 9, 10),
        ("c", "1", "t", 1, 9, 10),
    ]
    got = envelopes.envelope_validation(topic_rows(spark, rows), ["topic"], chunk=4).collect()[0]
    assert (got.rows, got.null_keys, got.null_values, got.bad_utf8_keys, got.late_rows, got.repeated_offsets) == (8, 1, 1, 1, 2, 3)


def test_level_shift_found_once(spark):
    import random

    from lagscope.operators.anomaly import level_shifts

    rng = random.Random(1)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    series = []
    for i in range(40):
        level = 100.0 if i < 20 else 400.0
        series.append(("t", start + dt.timedelta(minutes=10 * i), 50, level + rng.uniform(-10, 10)))
    series += [("flat", start + dt.timedelta(minutes=10 * i), 50, 100.0 + rng.uniform(-10, 10)) for i in range(40)]
    df = spark.createDataFrame(series, "sink_topic string, window_start timestamp, pairs long, mean_ms double")
    got = level_shifts(df, span=6, min_z=4.0).collect()
    at = [(r.sink_topic, r.change_at.replace(tzinfo=dt.timezone.utc)) for r in got]
    assert at == [("t", start + dt.timedelta(minutes=200))]
    assert 250 < got[0].shift_ms < 350
