"""Places of rows within their groups, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagscope.llm.tables import keep


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``at``, the place from 0 of each row in its group by the ``order`` columns, nulls first.

    Rows are sorted across the cluster and counted where they lie, so that a
    large group spreads over many tasks.  Rows equal in all ``order`` columns
    are numbered in any order.
    """
    rows = keep(rows.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "ordered")
    sizes = rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # A task can go on with one group of the tasks before it, so there are no more of these than tasks.
    resumed = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_task"), before.alias("_before")).where("_before is not null")
    here = F.row_number().over(Window.partitionBy("_part", group).orderBy(*order)) - 1
    counted = rows.withColumn("_here", here).join(F.broadcast(resumed), (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_task")), "left")
    return counted.withColumn("at", F.col("_here") + F.coalesce("_before", F.lit(0))).drop("_part", "_here", "_group", "_task", "_before")
