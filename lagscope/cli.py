"""Command line: run one named job over a folder of tables.

    python -m lagscope job_report /data/bench
    python -m lagscope latency_by_sink_topic /data/bench --out /data/reports/by_topic

    python -m lagscope job_generate /data/bench --set run_id=10000 --set work_dir=/data/live

    python -m lagscope sql /data/bench --set query="SELECT max(latency) FROM latencies"

``--set`` gives a job's own parameters.  Without ``--out`` the result is shown (``--rows`` rows); with it the result
is written as Parquet (or ``--format``).  Settings such as the master and the
checkpoint folder come from the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from lagscope.plans import delivery, envelopes, experiments, latency, pipelines, relations, relay, replays, runs, samples, streams

_MODULES = [latency, delivery, envelopes, pipelines, runs, relay, samples, streams, experiments, replays, relations]


def jobs() -> dict:
    """Every job of the plans modules: public functions taking
    (spark, tables_dir) and returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            returns = returns if isinstance(returns, str) else getattr(returns, "__name__", "")
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns == "DataFrame":
                found[name] = fn
    return found


def parameter(text: str) -> tuple[str, object]:
    """NAME=VALUE as name and value; numbers become numbers."""
    name, _, value = text.partition("=")
    for kind in (int, float):
        try:
            return name, kind(value)
        except ValueError:
            pass
    return name, value


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="lagscope", description="Run a lagscope job over a folder of tables.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"lagscope-{args.job}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    result = registry[args.job](spark, args.tables_dir, **dict(parameter(text) for text in args.set))
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
