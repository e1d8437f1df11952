"""Approximate jobs stay within their stated error against exact answers."""

from pyspark.sql import functions as F

from lagscope.plans import delivery, latency
from tests.compare import duck


def test_distinct_keys_within_five_percent(spark, sf001):
    exact = {
        (r[0], r[1]): r[2]
        for r in duck(sf001).execute(
            "SELECT 'source', topic, count(DISTINCT key) FROM source_topic GROUP BY topic "
            "UNION ALL SELECT 'sink', topic, count(DISTINCT key) FROM sink_topic GROUP BY topic"
        ).fetchall()
    }
    got = {(r.side, r.topic): r.distinct_keys for r in delivery.approx_distinct_keys(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_hot_keys_bounds(spark, sf001):
    con = duck(sf001)
    totals = dict(
        ((r[0], r[1]), r[2])
        for r in con.execute(
            "SELECT 'source', topic, count(*) FROM source_topic GROUP BY topic UNION ALL SELECT 'sink', topic, count(*) FROM sink_topic GROUP BY topic"
        ).fetchall()
    )
    counts = dict(
        ((r[0], r[1], r[2]), r[3])
        for r in con.execute(
            "SELECT 'source', topic, key, count(*) FROM source_topic WHERE key IS NOT NULL GROUP BY ALL "
            "UNION ALL SELECT 'sink', topic, key, count(*) FROM sink_topic WHERE key IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    hits = delivery.approx_hot_keys(spark, sf001)
    got = {(r.side, r.topic, r.key): r.est_rows for r in hits.select("side", "topic", F.col("key").cast("binary").alias("key"), "est_rows").collect()}
    got = {(s, t, bytes(k)): v for (s, t, k), v in got.items()}
    for (side, topic, key), n in counts.items():
        total = totals[(side, topic)]
        if n >= 0.01 * total:
            assert (side, topic, key) in got
    for (side, topic, key), est in got.items():
        total = totals[(side, topic)]
        true = counts[(side, topic, key)]
        assert true >= 0.005 * total
        assert true <= est <= true + 0.001 * total


def test_approx_percentiles_rank_error(spark, sf001):
    con = duck(sf001)
    pairs = (
        "SELECT k.topic AS sink_topic, (epoch_us(k.\"timestamp\") - epoch_us(s.\"timestamp\")) // 1000 AS latency, "
        "(epoch_us(k.\"timestamp\") // 3600000000) AS hour FROM source_topic s JOIN sink_topic k ON s.key = k.key"
    )
    by_topic = {}
    for topic, lat in con.execute(f"SELECT sink_topic, latency FROM ({pairs})").fetchall():
        by_topic.setdefault(topic, []).append(lat)

    def rank_ok(values, v, q):
        values = sorted(values)
        n = len(values)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)

    for r in latency.approx_latency_percentiles(spark, sf001).collect():
        vals = by_topic[r.sink_topic]
        assert r.pairs == len(vals)
        assert rank_ok(vals, r.p50_ms, 0.5) and rank_ok(vals, r.p99_ms, 0.99)
    by_hour = {}
    for topic, lat, hour in con.execute(pairs).fetchall():
        by_hour.setdefault((topic, hour), []).append(lat)
    for r in latency.approx_percentiles_by_window(spark, sf001).collect():
        hour = int(r.window_start.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()) // 3600
        vals = by_hour[(r.sink_topic, hour)]
        assert r.pairs == len(vals) and rank_ok(vals, r.p99_ms, 0.99)


def test_hourly_sketches_merge_within_rank_error(spark):
    import random

    from lagscope.operators.latency import latency_sketches, merge_latency_sketches, sketch_quantile

    rng = random.Random(7)
    rows = [(h, int(rng.lognormvariate(7, 1.2))) for h in range(24) for _ in range(2000)]
    df = spark.createDataFrame(rows, "hour int, latency long").withColumn("topic", F.lit("t"))
    hourly = latency_sketches(df, ["topic", "hour"], k=1000)
    daily = merge_latency_sketches(hourly, ["topic"]).select("pairs", sketch_quantile("sketch", 0.99).alias("p99")).collect()[0]
    values = sorted(v for _, v in rows)
    n = len(values)
    assert daily.pairs == n
    ranks = [i + 1 for i, v in enumerate(values) if v == daily.p99]
    assert ranks and min(abs(r - 0.99 * n) for r in ranks) <= 0.01 * n + 1


def test_daily_percentiles_from_hourly_sketches(spark, sf001):
    con = duck(sf001)
    by_day = {}
    for topic, day, lat in con.execute(
        "SELECT k.topic, CAST(make_timestamp((epoch_us(k.\"timestamp\") // 86400000000) * 86400000000) AS DATE), "
        "(epoch_us(k.\"timestamp\") - epoch_us(s.\"timestamp\")) // 1000 FROM source_topic s JOIN sink_topic k ON s.key = k.key"
    ).fetchall():
        by_day.setdefault((topic, day), []).append(lat)
    rows = latency.approx_percentiles_by_day(spark, sf001).collect()
    assert len(rows) == len(by_day)
    for r in rows:
        values = sorted(by_day[(r.sink_topic, r.day)])
        n = len(values)
        assert r.pairs == n
        for q, v in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(x - q * n) for x in ranks) <= 0.01 * n + 1
