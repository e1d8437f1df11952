"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file is DuckDB SQL over the tables registered as views
under their own names (source_topic, sink_topic, bench_runs, relay_rows,
latency_samples).  The tests compare every such job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
