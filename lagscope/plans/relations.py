"""The benchmark's tables as named relations for SQL of one's own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagscope.operators.matching import match_pairs
from lagscope.plans.latency import observations
from lagscope.plans.tables import sink_topic, source_topic, table, table_path
from lagscope.sources.storage import exists

_TABLES = ("bench_runs", "relay_rows", "latency_samples")

LATENCY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION latency_ms(written TIMESTAMP, arrived TIMESTAMP)
RETURNS BIGINT
COMMENT 'Whole milliseconds from one instant to another, truncated toward zero'
RETURN (unix_micros(arrived) - unix_micros(written)) DIV 1000
"""

#: Latencies per sink topic, as an example of what the relations offer.
REPORT = """
SELECT sink_topic, count(*) AS pairs, percentile(latency, array(0.5, 0.99)) AS p50_p99_ms
FROM latencies GROUP BY sink_topic
"""


def register_relations(spark: SparkSession, tables_dir: str) -> list[str]:
    """Name a folder's tables for SQL in this session; returns the names.

    ``source`` and ``sink`` hold the messages of both topics as observations
    (timestamp, key), ``latencies`` every matched pair.  ``source_topic``,
    ``sink_topic`` and the other tables are there as stored, if the folder has
    them.  The function ``latency_ms`` applies the latency rule to two instants.
    Relations are read when a query uses them."""
    spark.sql(LATENCY_FUNCTION)
    source, sink = source_topic(spark, tables_dir), sink_topic(spark, tables_dir)
    relations = {
        "source_topic": source,
        "sink_topic": sink,
        "source": observations(source),
        "sink": observations(sink),
        "latencies": match_pairs(source, sink),
    }
    relations |= {name: table(spark, tables_dir, name) for name in _TABLES if exists(spark, table_path(tables_dir, name))}
    for name, rows in relations.items():
        rows.createOrReplaceTempView(name)
    return sorted(relations)


def sql(spark: SparkSession, tables_dir: str, query: str = REPORT) -> DataFrame:
    """The result of a SQL query over the named relations of a folder of tables."""
    register_relations(spark, tables_dir)
    return spark.sql(query)
