"""Checks on topic records: ordering, gaps, sizes, validity and rates.

Ordered scans over a topic partition (the latest earlier timestamp, the next
present offset) are split into fixed-width offset chunks.  A small per-chunk
summary carries the state across chunk borders, and the row-level window runs
per chunk, so a partition holding a third of all rows still spreads over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagscope.functions.columns import MICROS_PER_MINUTE, exact_percentiles, floor_time, latency_ms
from lagscope.operators.skew import spread

DEFAULT_CHUNK = 1 << 16


def _chunk(offset: str, width: int):
    o = F.col(offset)
    return F.call_function("div", o - F.pmod(o, F.lit(width)), F.lit(width))


def prior_max(
    rows: DataFrame, part_cols: list[str], chunk: int = DEFAULT_CHUNK, with_repeats: bool = False, of: str = "timestamp"
) -> DataFrame:
    """Add ``prior_max``: the largest ``of`` among rows of the same partition
    with a strictly lower offset (null if none).  With ``with_repeats``, also
    ``repeat``: whether the row repeats the offset of the row before it (every
    copy of a position but one), read from the same ordered pass."""
    rows = rows.withColumn("_chunk", _chunk("offset", chunk))
    keys = part_cols + ["_chunk"]
    carry = (
        rows.groupBy(*keys)
        .agg(F.max(of).alias("_chunk_max"))
        .withColumn(
            "_carry",
            F.max("_chunk_max").over(
                Window.partitionBy(*part_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("_chunk_max")
    )
    ordered = Window.partitionBy(*keys).orderBy("offset")
    inside = ordered.rangeBetween(Window.unboundedPreceding, -1)
    scanned = spread(rows, keys).join(carry, keys, "left").withColumn(
        "prior_max", F.greatest(F.col("_carry"), F.max(of).over(inside))
    )
    if with_repeats:
        scanned = scanned.withColumn("repeat", F.coalesce(F.lag("offset").over(ordered) == F.col("offset"), F.lit(False)))
    return scanned.drop("_chunk", "_carry")


def late_rows(rows: DataFrame, part_cols: list[str], chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Rows whose timestamp is older than a row at a lower offset of the same
    partition, with ``lateness_ms``."""
    scanned = prior_max(rows, part_cols, chunk)
    return scanned.where(F.col("timestamp") < F.col("prior_max")).withColumn(
        "lateness_ms", latency_ms("timestamp", "prior_max")
    )


def offset_gaps(rows: DataFrame, part_cols: list[str], chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Maximal ranges of offsets missing between consecutive present offsets
    of each partition: gap_start, gap_end, missing."""
    keys = part_cols + ["_chunk"]
    present = spread(rows.select(*part_cols, "offset", _chunk("offset", chunk).alias("_chunk")), keys).distinct()
    next_chunk = (
        present.groupBy(*keys)
        .agg(F.min("offset").alias("_first"))
        .withColumn("_next_first", F.lead("_first").over(Window.partitionBy(*part_cols).orderBy("_chunk")))
        .drop("_first")
    )
    nxt = F.lead("offset").over(Window.partitionBy(*keys).orderBy("offset"))
    stepped = present.withColumn("_next", nxt).join(next_chunk, keys, "left")
    following = F.coalesce(F.col("_next"), F.col("_next_first"))
    return (
        stepped.withColumn("_following", following)
        .where(F.col("_following") - F.col("offset") > 1)
        .select(
            *part_cols,
            (F.col("offset") + 1).alias("gap_start"),
            (F.col("_following") - 1).alias("gap_end"),
            (F.col("_following") - F.col("offset") - 1).alias("missing"),
        )
    )


def envelope_validation(rows: DataFrame, group_cols: list[str], chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per group: rows, null keys, tombstones, keys that are not UTF-8, late
    rows and repeated (partition, offset) positions."""
    part_cols = group_cols + ["partition"]
    key = F.col("key")
    # Flags stand in for keys and payloads, so neither is shuffled or sorted.
    flags = rows.select(
        *part_cols,
        "offset",
        "timestamp",
        key.isNull().alias("_no_key"),
        F.col("value").isNull().alias("_no_value"),
        (key.isNotNull() & ~F.is_valid_utf8(key)).alias("_bad_key"),
    )
    scanned = prior_max(flags, part_cols, chunk, with_repeats=True)
    return scanned.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_no_key"), 1)).alias("null_keys"),
        F.count(F.when(F.col("_no_value"), 1)).alias("null_values"),
        F.count(F.when(F.col("_bad_key"), 1)).alias("bad_utf8_keys"),
        F.count(F.when(F.col("timestamp") < F.col("prior_max"), 1)).alias("late_rows"),
        F.count(F.when(F.col("repeat"), 1)).alias("repeated_offsets"),
    )


def payload_sizes(rows: DataFrame, group_cols: list[str], large_bytes: int = 1024) -> DataFrame:
    """Per group: rows, null payloads and byte-size statistics of the others,
    with an exact interpolated p99."""
    sized = rows.select(*group_cols, F.octet_length("value").alias("size"))
    counted = sized.groupBy(*group_cols, "size").agg(F.count(F.lit(1)).alias("_n"))
    has = F.col("size").isNotNull()
    agg = counted.groupBy(*group_cols).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(~has, F.col("_n"))), F.lit(0)).cast("long").alias("null_values"),
        F.min("size").alias("min_bytes"),
        F.max("size").alias("max_bytes"),
        (F.sum(F.col("size").cast("long") * F.col("_n")).cast("double") / F.sum(F.when(has, F.col("_n")))).alias(
            "avg_bytes"
        ),
        exact_percentiles(F.when(has, F.col("size")), [0.99], F.col("_n")).alias("_p"),
        F.coalesce(F.sum(F.when(F.col("size") > large_bytes, F.col("_n"))), F.lit(0)).cast("long").alias("over_1kb"),
    )
    return agg.select(
        *group_cols,
        "rows",
        "null_values",
        "min_bytes",
        "max_bytes",
        "avg_bytes",
        F.col("_p")[0].alias("p99_bytes"),
        "over_1kb",
    )


def per_minute(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows per whole UTC minute of their timestamp."""
    return (
        rows.withColumn("minute_start", floor_time("timestamp", MICROS_PER_MINUTE))
        .groupBy(*group_cols, "minute_start")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
