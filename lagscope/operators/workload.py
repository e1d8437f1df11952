"""Synthetic workloads: the rows a load producer publishes for each run.

For run r and id i (0 to rows - 1), code1 is drawn uniformly from
[code1_min, code1_max] and code2 cycles through the run's status list, each
replaced by null with probability null_fraction.  The draws are hashes of
(seed, run_id, id), not a stateful random generator, so the same seed gives
the same rows for any partitioning, in batch and in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def uniform(seed: int, stream: str, *cols: Column) -> Column:
    """A draw in [0, 1) from a hash of (seed, stream, cols)."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_UNIT)


def code1(seed: int, run_id: Column, row_id: Column, lo: Column, hi: Column) -> Column:
    """Uniform integer in [lo, hi], both included."""
    span = (hi.cast("long") - lo.cast("long") + 1).cast("double")
    return (lo.cast("long") + F.floor(uniform(seed, "code1", run_id, row_id) * span)).cast("int")


def code2(seed: int, run_id: Column, row_id: Column, values: Column, null_fraction: Column) -> Column:
    """Element (id mod n) of ``values`` counted from 0, or null with
    probability ``null_fraction``."""
    n = F.size(values)
    pick = F.when(n > 0, F.element_at(values, (F.pmod(row_id, F.greatest(n, F.lit(1)).cast("long")) + 1).cast("int")))
    return F.when(uniform(seed, "code2", run_id, row_id) >= null_fraction, pick)


def encode_message(key_prefix: Column, row_id: Column, c1: Column, c2: Column) -> dict[str, Column]:
    """Message key (prefix, nothing when null, then the id in decimal) and
    value (code1, then '-' and the status unless it is null)."""
    return {
        "key": F.concat(F.coalesce(key_prefix, F.lit("")), row_id.cast("string")),
        "value": F.concat_ws("-", c1.cast("string"), c2),
    }


def workload_ids(runs: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """One row per (run_id, id) for id in [0, rows), carrying the run's settings.

    Ids are laid out in chunks of ``chunk_rows``; chunks are spread over the
    cluster before they are expanded, so a run of any size is generated by
    many tasks.  The spread names its partition count: the chunk table is
    tiny, and adaptive execution would otherwise merge it into one task that
    then expands every id.
    """
    chunks = runs.where(F.col("rows") > 0).select(
        "*",
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("rows") / F.lit(chunk_rows)) - 1, F.lit(-1)).cast("long"))
        ).alias("_chunk"),
    )
    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = chunks.repartition(tasks, "run_id", "_chunk")
    lo = F.col("_chunk") * F.lit(chunk_rows)
    hi = F.least(lo + F.lit(chunk_rows), F.col("rows")) - 1
    return spread.select("*", F.explode(F.sequence(lo, hi)).alias("id")).drop("_chunk")


def workload_rows(runs: DataFrame, seed: int = 7, chunk_rows: int = 100_000) -> DataFrame:
    """(run_id, id, code1, code2) for every run."""
    ids = workload_ids(runs, chunk_rows)
    run_id, row_id = F.col("run_id"), F.col("id")
    return ids.select(
        "run_id",
        "id",
        code1(seed, run_id, row_id, F.col("code1_min"), F.col("code1_max")).alias("code1"),
        code2(seed, run_id, row_id, F.col("code2_values"), F.col("null_fraction")).alias("code2"),
    )
