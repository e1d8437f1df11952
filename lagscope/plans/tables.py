"""Loading the benchmark's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagscope.sources.topics import read_topic


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, read as it is."""
    return spark.read.parquet(table_path(tables_dir, name))


def source_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of every source topic (Kafka record schema)."""
    return read_topic(spark, table_path(tables_dir, "source_topic"))


def sink_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of every sink topic (Kafka record schema)."""
    return read_topic(spark, table_path(tables_dir, "sink_topic"))


def stream_files(tables_dir: str, name: str) -> str:
    """Path pattern for reading a table's files as a stream."""
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"
