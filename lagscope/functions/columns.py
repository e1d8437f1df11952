"""Time, key and percentile expressions.

All time arithmetic works on microseconds since the Unix epoch, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(c: str | Column) -> Column:
    """Message key bytes read as text.  The bytes are kept as they are, so
    invalid UTF-8 stays distinct and comparisons remain exact."""
    return _col(c).cast("string")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Signed microseconds from ``start`` to ``end``."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def latency_ms(start: str | Column, end: str | Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, truncated toward zero
    (1,999 us gives 1 and -1,999 us gives -1).  Instants are subtracted, so a
    daylight-saving change in the session zone does not shift the result."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS_PER_MS))


def floor_time(ts: str | Column, width_micros: int) -> Column:
    """Start of the tumbling bucket of ``width_micros`` holding ``ts``, with
    buckets aligned to 1970-01-01 00:00:00 UTC."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_micros)))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    us = F.unix_micros(_col(ts))
    days = F.call_function("div", us - F.pmod(us, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def exact_percentiles(
    value: str | Column, qs: Sequence[float], frequency: str | Column | None = None
) -> Column:
    """Exact interpolated percentiles: for n sorted values v and h = q(n-1),
    v[floor h] + (h - floor h)(v[ceil h] - v[floor h]).

    Pass ``frequency`` when the input was pre-aggregated to (value, count):
    the aggregate then holds one entry per distinct value instead of one per
    row, which keeps the final merge small however many rows are behind it.
    """
    pct = F.array(*[F.lit(float(q)) for q in qs])
    if frequency is None:
        return F.percentile(_col(value), pct)
    return F.percentile(_col(value), pct, _col(frequency))
