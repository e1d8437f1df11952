"""Match messages seen at the two ends of a pipeline.

A pair is a source message and a sink message with equal keys.  Keys are
compared as bytes (the exact text, invalid UTF-8 included); null keys never
match; nothing is deduplicated, so a key seen m times at the source and n
times at the sink gives m * n pairs; payloads are not compared.  The latency
of a pair is sink time minus source time in whole milliseconds, truncated
toward zero, and zero or negative values are kept.

The same function serves batch and streaming inputs: on two streams Spark
plans it as a symmetric hash join whose state keeps every row, so a partner
matches however late it arrives.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagscope.functions.columns import key_text, latency_ms, micros_between
from lagscope.operators.skew import SkewPolicy, find_hot_keys, hot_key_frame, salted

PAIR_COLUMNS = [
    "key",
    "source_topic",
    "source_partition",
    "source_offset",
    "source_ts",
    "sink_topic",
    "sink_partition",
    "sink_offset",
    "sink_ts",
    "latency",
]

DEFAULT_SKEW = SkewPolicy()


def message_side(df: DataFrame, prefix: str, with_values: bool = False, extra: list[str] | None = None) -> DataFrame:
    """Messages with a key, as ``_k``, and their place and time named after their side."""
    cols = [
        F.col("key").alias("_k"),
        F.col("topic").alias(f"{prefix}_topic"),
        F.col("partition").alias(f"{prefix}_partition"),
        F.col("offset").alias(f"{prefix}_offset"),
        F.col("timestamp").alias(f"{prefix}_ts"),
    ]
    if with_values:
        cols.append(F.col("value").alias(f"{prefix}_value"))
    cols += [F.col(c) for c in extra or []]
    return df.where(F.col("key").isNotNull()).select(*cols)


def spread_hot_keys(
    source: DataFrame,
    sink: DataFrame,
    skew: SkewPolicy | None = DEFAULT_SKEW,
    hot_keys: dict[bytes, tuple[int, int]] | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides of a match on ``_k`` and the columns to join them on.

    The sides have the columns of ``message_side``.  ``hot_keys`` gives the (source,
    sink) salt counts of known hot keys; without it, batch inputs are sampled
    as ``skew`` says.  Where no key is hot both sides come back unchanged.
    """
    hot_source: dict[bytes, int] = {}
    hot_sink: dict[bytes, int] = {}
    if hot_keys:
        hot_source = {k: int(v[0]) for k, v in hot_keys.items()}
        hot_sink = {k: int(v[1]) for k, v in hot_keys.items()}
    elif skew is not None and not (source.isStreaming or sink.isStreaming):
        hot_source = find_hot_keys(source, "_k", skew)
        hot_sink = find_hot_keys(sink, "_k", skew)
    if not hot_source and not hot_sink:
        return source, sink, ["_k"]
    hot = hot_key_frame(source.sparkSession, hot_source, hot_sink)
    places = [[F.col(f"{side}_{c}") for c in ("topic", "partition", "offset")] for side in ("source", "sink")]
    source = salted(source, "_k", hot, "left", "right", places[0])
    sink = salted(sink, "_k", hot, "right", "left", places[1])
    return source, sink, ["_k", "_salt_left", "_salt_right"]


def soon_after(keys: list[str], max_latency_seconds: int) -> Column:
    """Join condition of sides aliased ``source`` and ``sink``: equal ``keys``,
    and the sink time 0 to ``max_latency_seconds`` after the source time."""
    equal = reduce(and_, [F.col(f"source.{k}") == F.col(f"sink.{k}") for k in keys])
    bound = F.expr(f"INTERVAL {int(max_latency_seconds)} SECONDS")
    return equal & (F.col("sink_ts") >= F.col("source_ts")) & (F.col("sink_ts") <= F.col("source_ts") + bound)


def match_pairs(
    source: DataFrame,
    sink: DataFrame,
    *,
    with_values: bool = False,
    source_extra: list[str] | None = None,
    sink_extra: list[str] | None = None,
    skew: SkewPolicy | None = DEFAULT_SKEW,
    hot_keys: dict[bytes, tuple[int, int]] | None = None,
) -> DataFrame:
    """Every (source, sink) pair of messages with equal keys.

    Both inputs have the topic record schema.  Returns ``PAIR_COLUMNS`` (plus
    ``source_value``/``sink_value`` as bytes when ``with_values``, and any
    extra columns carried from either side).

    On batch inputs, keys holding a large share of either side are found
    from a sample and salted (see ``lagscope.operators.skew``), so one key
    cannot pin a whole side's rows to one task.  Pass ``skew=None`` to join
    without that step.  Unused columns are pruned by the optimizer before
    the shuffle, so aggregates over the pairs move only what they read.

    Streams cannot be sampled.  ``hot_keys`` names known hot keys with their
    (source, sink) salt counts, for example from the ``hot_keys`` job run over
    history; the stream join then spreads each one over that many state
    partitions.  The counts must stay the same across restarts of a query.
    """
    src = message_side(source, "source", with_values, source_extra)
    snk = message_side(sink, "sink", with_values, sink_extra)
    src, snk, keys = spread_hot_keys(src, snk, skew, hot_keys)
    pairs = src.join(snk, keys, "inner")
    out = [key_text("_k").alias("key")] + [c for c in PAIR_COLUMNS[1:-1]]
    out.append(latency_ms("source_ts", "sink_ts").alias("latency"))
    if with_values:
        out += ["source_value", "sink_value"]
    out += (source_extra or []) + (sink_extra or [])
    return pairs.select(*out)


def bounded_pairs(
    source: DataFrame,
    sink: DataFrame,
    max_latency_seconds: int = 60,
    watermark_seconds: int | None = None,
    *,
    with_values: bool = False,
    skew: SkewPolicy | None = DEFAULT_SKEW,
    hot_keys: dict[bytes, tuple[int, int]] | None = None,
) -> DataFrame:
    """Pairs whose sink time lies 0 to ``max_latency_seconds`` after the source
    time (compared in microseconds).

    With ``watermark_seconds`` both inputs are watermarked on their
    timestamps; on streams Spark then drops join state that can no longer
    find a partner, so state stays bounded by the latency window.
    Hot keys are spread as in ``match_pairs``.
    """
    if watermark_seconds is not None:
        delay = f"{int(watermark_seconds)} seconds"
        source = source.withWatermark("timestamp", delay)
        sink = sink.withWatermark("timestamp", delay)
    src, snk = message_side(source, "source", with_values), message_side(sink, "sink", with_values)
    src, snk, keys = spread_hot_keys(src, snk, skew, hot_keys)
    pairs = src.alias("source").join(snk.alias("sink"), soon_after(keys, max_latency_seconds), "inner")
    bound_us = int(max_latency_seconds) * 1_000_000
    gap = micros_between("source_ts", "sink_ts")
    pairs = pairs.where((gap >= 0) & (gap <= bound_us))
    out = [key_text("source._k").alias("key")] + PAIR_COLUMNS[1:-1]
    out.append(latency_ms("source_ts", "sink_ts").alias("latency"))
    if with_values:
        out += ["source_value", "sink_value"]
    return pairs.select(*out)
