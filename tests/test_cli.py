"""The command line finds every job and runs one."""

import os
import subprocess
import sys
import tempfile

from lagscope.cli import jobs

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_jobs_found():
    found = jobs()
    for name in ["job_report", "match_latency", "delivery_counts", "latency_by_run", "job_monitor", "relay_upsert"]:
        assert name in found
    assert "history_hot_keys" not in found and "observations" not in found


def test_cli_writes_a_result(sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="lagscope-cli-"), "report")
    env = dict(os.environ, PYTHONPATH=ROOT)
    done = subprocess.run(
        [sys.executable, "-m", "lagscope", "delivery_counts", sf0001, "--out", out],
        cwd=tempfile.mkdtemp(), env=env, capture_output=True, text=True, timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
