"""Column expressions shared by every job (all JVM-side built-ins)."""

from lagscope.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    exact_percentiles,
    floor_time,
    key_text,
    latency_ms,
    micros_between,
    utc_day,
)
from lagscope.functions.payload import payload_fields

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "MICROS_PER_MINUTE",
    "exact_percentiles",
    "floor_time",
    "key_text",
    "latency_ms",
    "micros_between",
    "payload_fields",
    "utc_day",
]
