"""Idempotent keyed relay: the latest message of every key wins and a null
payload deletes the key.

The winning message per key is a streaming aggregate (a max over a
(timestamp, topic, partition, offset, value) struct) whose state lives in
Spark's checkpointed state store.  In update mode each micro-batch emits the
keys it changed; the callback writes them to a folder named after the batch,
overwritten if the batch is replayed, so a restart neither loses nor
double-applies a batch.  Readers take each key's row from the newest batch
folder that holds it and drop tombstones (merge on read).

Every ``snapshot_every`` batches the live rows so far are written as a
snapshot.  Readers then need only the newest snapshot and the batches after
it, so a read costs what the table holds, not what it ever received.  Older
folders stay for readers that still use them; retention is up to the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lagscope.plans.relay import latest_per_key, live_rows
from lagscope.sources.storage import exists, subfolders


def _last_snapshot(spark: SparkSession, table_path: str) -> tuple[int, str | None]:
    """The first batch that the newest whole snapshot lacks, and the snapshot's folder."""
    for name in reversed(subfolders(spark, f"{table_path}/snapshots")):
        if exists(spark, f"{table_path}/snapshots/{name}/_SUCCESS"):
            return int(name.split("-")[1]), f"{table_path}/snapshots/{name}"
    return 0, None


def _newest_rows(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The newest row of every key, tombstones included; ``before`` leaves out that batch and later ones."""
    first, snapshot = _last_snapshot(spark, table_path)
    batches = [(int(name.split("-")[1]), name) for name in subfolders(spark, f"{table_path}/changes")]
    paths = [f"{table_path}/changes/{name}" for batch, name in batches if first <= batch and (before is None or batch < before)]
    rows = spark.read.parquet(*([snapshot] if snapshot else []), *paths)
    newest = rows.groupBy("key").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["key", "batch_id"], "left_semi")


def _write_changes(table_path: str, snapshot_every: int):
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if epoch_id and epoch_id % snapshot_every == 0 and _last_snapshot(spark, table_path)[0] < epoch_id:
            # All earlier batches are final by now.  A snapshot broken off is left behind and written anew.
            live = _newest_rows(spark, table_path, epoch_id).where(F.col("value").isNotNull())
            live.write.parquet(f"{table_path}/snapshots/before-{epoch_id:012d}-{uuid.uuid4().hex[:8]}")
        changed = batch.withColumn("batch_id", F.lit(epoch_id).cast("long"))
        changed.write.mode("overwrite").parquet(f"{table_path}/changes/batch-{epoch_id:012d}")

    return write


def upsert_writer(messages: DataFrame, checkpoint: str, table_path: str, snapshot_every: int = 100) -> DataStreamWriter:
    """Merge a topic stream into the keyed table at ``table_path``."""
    return (
        latest_per_key(messages)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(table_path.rstrip("/"), snapshot_every))
    )


def read_upserted(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed table: one row per live key (key, value, topic, partition,
    offset, timestamp)."""
    return live_rows(_newest_rows(spark, table_path.rstrip("/")))
