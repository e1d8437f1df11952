"""Running streaming queries over a bounded replay of their input."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


#: State stores that keep their rows in files on each executor's disk, with one store for each partition of a
#: join and a shared limit on the memory of all stores of an executor.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for the streams started within."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """The streams started within may keep more state than executors have memory.
    One that is resumed stays with the kind of state that its checkpoint has."""
    with ExitStack() as settings:
        for name, value in STATE_ON_DISK.items():
            settings.enter_context(setting(spark, name, value))
        yield


def run_available(writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer``, process everything available (including the no-data
    batch that lets watermarks close windows) and wait until it stops."""
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def final_watermark(query: StreamingQuery) -> dt.datetime | None:
    """Event-time watermark reached by the query's last batch (UTC)."""
    for progress in reversed(query.recentProgress or []):
        event_time = getattr(progress, "eventTime", None)
        if event_time is None and isinstance(progress, dict):
            event_time = progress.get("eventTime")
        mark = (event_time or {}).get("watermark")
        if mark:
            return dt.datetime.fromisoformat(mark.replace("Z", "+00:00"))
    return None
