"""Reading named tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagscope.sources.storage import new_work_dir
from lagscope.streaming.runner import setting

#: Spark drops the shuffle files of a query as soon as it has ended, not when the driver happens to collect garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to shared storage and read back: computed once, and safe when an executor is lost."""
    path = new_work_dir(df.sparkSession, purpose)
    with setting(df.sparkSession, DROP_SHUFFLES, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
