"""Whether a run's tail latency differs from an earlier run's by more than chance explains.

Messages of one minute share its fortunes, so a run's minutes are redrawn, not
its messages: each redraw takes as many of them as the run has, with
replacement, and gives a p99 of its own.  The redraws of a run are dealt to
several tasks, which all see the run's counts per minute and latency; these
grow with its minutes and the spread of its latencies, not with its messages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagscope.functions.columns import exact_percentiles

QUANTILE = 0.99


def weighted_percentile(values: np.ndarray, counts: np.ndarray, q: float) -> float:
    """Exact interpolated percentile of ascending ``values`` that occur ``counts`` times."""
    ends = np.cumsum(counts)
    place = q * (ends[-1] - 1)
    low, high = values[np.searchsorted(ends, [np.floor(place), np.ceil(place)], "right")]
    return float(low + (place - np.floor(place)) * (high - low))


def redrawn_percentiles(counts: DataFrame, redraws: int = 2000, tasks: int = 20, seed: int = 7) -> DataFrame:
    """(run_id, redraw, redrawn) from ``counts`` (run_id, minute, latency, _n)."""

    def redraw(table: pa.Table) -> pa.Table:
        table = table.sort_by("latency")
        run, part = table["run_id"][0].as_py(), table["part"][0].as_py()
        minutes, minute = np.unique(table["minute"].to_numpy(), return_inverse=True)
        latency, n = table["latency"].to_numpy(), table["_n"].to_numpy()
        rng = np.random.default_rng([seed, abs(run), part])
        own = np.arange(part, redraws, tasks)
        found = []
        for _ in own:
            drawn = np.bincount(rng.integers(0, len(minutes), len(minutes)), minlength=len(minutes))
            found.append(weighted_percentile(latency, n * drawn[minute], QUANTILE))
        return pa.table({"run_id": pa.array([run] * len(own), pa.int64()), "redraw": pa.array(own, pa.int64()), "redrawn": pa.array(found, pa.float64())})

    parts = F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("part")
    return counts.select("run_id", "minute", "latency", "_n", parts).groupBy("run_id", "part").applyInArrow(redraw, "run_id long, redraw long, redrawn double")


def compare_with_previous(counts: DataFrame, runs: DataFrame, redraws: int = 2000) -> DataFrame:
    """Each run against the latest earlier one with its pipeline and rate: both
    p99 latencies, and the bounds that all but a fortieth of the redrawn
    differences keep on either side.  A difference is a change if the bounds
    exclude zero."""
    tails = counts.groupBy("run_id").agg(exact_percentiles("latency", [QUANTILE], "_n")[0].alias("p99_ms"))
    earlier = Window.partitionBy("pipeline", "rows_per_second").orderBy("started_at", "run_id")
    measured = runs.where("pipeline is not null").join(tails, "run_id")
    pairs = measured.select("run_id", "p99_ms", F.lag("run_id").over(earlier).alias("base_run_id"), F.lag("p99_ms").over(earlier).alias("base_p99_ms")).where("base_run_id is not null")
    drawn = redrawn_percentiles(counts, redraws)
    both = pairs.join(drawn, "run_id").join(drawn.select(F.col("run_id").alias("base_run_id"), "redraw", F.col("redrawn").alias("base_redrawn")), ["base_run_id", "redraw"])
    bounds = [F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY redrawn - base_redrawn)").alias(name) for q, name in ((0.025, "low_ms"), (0.975, "high_ms"))]
    return both.groupBy("run_id", "base_run_id", "p99_ms", "base_p99_ms").agg(*bounds)
