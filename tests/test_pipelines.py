"""Two pipelines compared on a few messages whose results are counted by hand; runs and messages are made up for the test."""

import pytest

from lagscope.plans import pipelines
from tests.rows import at_us, topic_rows

SEC = 1_000_000
T0 = 1_772_323_200 * SEC  # 2026-03-01 00:00:00 UTC
RUNS = (
    "run_id long, pipeline string, source_topic string, sink_topic string, key_prefix string, rows long, rows_per_second int, partitions int, seconds int, "
    "code1_min int, code1_max int, code2_values array<string>, null_fraction double, started_at timestamp, stopped_at timestamp, notes string"
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Latencies in ms: fast 100, 200, 300 and a lost message; slow 200 and 7000."""
    base = str(tmp_path_factory.mktemp("tables"))
    sent = {"fast": [100, 200, 300, None], "slow": [200, 7000]}
    runs = [
        (k, name, f"in.{name}", f"out.{name}", None, len(sent[name]), 10, 1, 60, 0, 9, ["x"], 0.0, at_us(T0), at_us(T0 + 60 * SEC), None)
        for k, name in enumerate(sent)
    ]
    source = [(f"{name}{k}", "1", f"in.{name}", 0, k, T0 + k * SEC) for name in sent for k in range(len(sent[name]))]
    sink = [(f"{name}{k}", "1", f"out.{name}", 0, k, T0 + k * SEC + ms * 1000) for name in sent for k, ms in enumerate(sent[name]) if ms]
    spark.createDataFrame(runs, RUNS).write.parquet(f"{base}/bench_runs.parquet")
    topic_rows(spark, source).write.parquet(f"{base}/source_topic.parquet")
    topic_rows(spark, sink).write.parquet(f"{base}/sink_topic.parquet")
    return base


def test_losses_and_late_rows(spark, tables):
    found = pipelines.loss_by_sink_topic(spark, tables).select("sink_topic", "source_rows", "lost_rows", "late_rows").collect()
    assert sorted(map(tuple, found)) == [("out.fast", 4, 1, 0), ("out.slow", 2, 0, 1)]


def test_head_to_head(spark, tables):
    (row,) = pipelines.job_compare_relays(spark, tables).collect()
    # Of six pairs of latencies the slow pipeline wins one (200 against 300) and ties one.
    assert (row.rows_per_second, row.a, row.b) == (10, "fast", "slow")
    assert (row.a_p99_ms, row.b_p99_ms, row.b_faster_share) == pytest.approx((298.0, 6932.0, 0.25))
    assert (row.a_lost_share, row.b_lost_share) == (0.25, 0.0)
