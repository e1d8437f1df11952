"""Order and backlog of pipelines on a few messages whose results are counted by hand."""

from lagscope.operators import flow
from tests.rows import topic_rows

SEC = 1_000_000
T0 = 1_772_323_200 * SEC  # 2026-03-01 00:00:00 UTC


def test_overtaken_deliveries(spark):
    source = [(key, "1", "in", 0, k, T0 + k) for k, key in enumerate("abcd")] + [("a", "1", "in", 0, 9, T0 + 9), (None, "1", "in", 0, 10, T0)]
    # c comes before a and b; the repeat of b, keys nobody sent and null keys do not count.
    arrivals = ["c", "a", "b", "b", "d", "unsent", None]
    sink = [(key, "1", "out", 0, k, T0 + SEC) for k, key in enumerate(arrivals)] + [("a", "1", "out", 1, 0, T0 + SEC), ("d", "1", "other", 0, 0, T0)]
    for chunk in (2, 65_536):
        found = flow.delivery_order(topic_rows(spark, source), topic_rows(spark, sink), chunk).collect()
        assert sorted(map(tuple, found)) == [("other", 1, 0, 0), ("out", 5, 2, 2)]


def test_messages_in_flight(spark):
    # (written, arrived) in seconds: a spans two minutes, c takes no time, d is lost, e starts with its minute.
    flights = {"a": (0, 70), "b": (10, 20), "c": (65, 65), "d": (1, None), "e": (120, 121)}
    source = [(key, "1", "in", 0, k, T0 + written * SEC) for k, (key, (written, _)) in enumerate(flights.items())]
    sink = [(key, "1", "out", 0, k, T0 + arrived * SEC) for k, (key, (_, arrived)) in enumerate(flights.items()) if arrived is not None]
    sink.append(("b", "1", "out", 0, 9, T0 + 300 * SEC))  # a repeat
    found = flow.inflight(topic_rows(spark, source), topic_rows(spark, sink)).orderBy("minute_start").collect()
    assert [(r.minute_start.minute, r.peak, r.left_over) for r in found] == [(0, 2, 1), (1, 1, 0), (2, 1, 0)]
