"""Physical plans: no cartesian products, Python only where intended,
column pruning at the scan and partition pruning on range reads."""

import datetime as dt
import tempfile

import pytest

from lagscope.plans import  latency
PYTHON_ON_PURPOSE = {"approx_hot_keys"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_own_sql_gives_the_matched_pairs(spark, sf0001):
    """Matching and the latency rule written by hand equal the job."""
    from lagscope.plans import latency, relations

    own = relations.sql(spark, sf0001, "SELECT key, latency_ms(s.timestamp, k.timestamp) AS latency FROM source s JOIN sink k USING (key)")
    pairs = latency.match_latency(spark, sf0001).select("key", "latency")
    assert own.count() == pairs.count() > 0 and own.exceptAll(pairs).count() == 0
    assert relations.register_relations(spark, sf0001) == ["bench_runs", "latencies", "latency_samples", "relay_rows", "sink", "sink_topic", "source", "source_topic"]
