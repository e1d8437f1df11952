"""Small topic tables built by the tests.  The keys, payloads and times are
made up for the tests."""

from __future__ import annotations

import datetime as dt

from lagscope.sources.topics import TOPIC_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def at_us(us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=us)


def topic_rows(spark, rows):
    """rows: (key, value, topic, partition, offset, time in microseconds)."""
    data = [
        (
            None if k is None else bytearray(k.encode() if isinstance(k, str) else k),
            None if v is None else bytearray(v.encode() if isinstance(v, str) else v),
            t,
            p,
            o,
            at_us(us),
            0,
        )
        for k, v, t, p, o, us in rows
    ]
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def edge_sides(spark):
    """Edge cases of matching: truncation, negatives, repeats, lost, orphan, null."""
    src = [
        ("a", "1", "in", 0, 0, 0),
        ("b", "1", "in", 0, 1, 900),
        ("c", "1", "in", 0, 2, 0),
        ("d", "1", "in", 0, 3, 1999),
        ("e", "1", "in", 0, 4, 0),
        ("f", "1", "in", 0, 5, 0),
        ("f", "1", "in", 0, 6, 10000),
        ("lost", "1", "in", 0, 7, 0),
        (None, "1", "in", 0, 8, 0),
    ]
    snk = [
        ("a", "1", "out", 0, 0, 250000),
        ("b", "1", "out", 0, 1, 1100),
        ("c", "1", "out", 0, 2, 1999),
        ("d", "1", "out", 0, 3, 0),
        ("e", "1", "out", 0, 4, 100000),
        ("e", "1", "out", 0, 5, 300000),
        ("f", "1", "out", 0, 6, 50000),
        ("f", "1", "out", 0, 7, 70000),
        ("orphan", "1", "out", 0, 8, 0),
        (None, "1", "out", 0, 9, 5000),
    ]
    return topic_rows(spark, src), topic_rows(spark, snk)
