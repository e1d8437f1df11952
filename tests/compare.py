"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["source_topic", "sink_topic", "bench_runs", "relay_rows", "latency_samples"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con


def norm(v):
    """A comparable form: instants as UTC microseconds, dates as ISO text,
    floats to nine significant digits, sequences as tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(table, text_cols=()) -> list[tuple]:
    """Normalised rows of a pyarrow table, sorted.  ``text_cols`` hold text
    shipped as bytes; invalid UTF-8 is decoded to U+FFFD as Spark does."""
    names = table.column_names
    out = []
    for r in table.to_pylist():
        vals = []
        for n in names:
            v = r[n]
            if n in text_cols and v is not None:
                v = bytes(v).decode("utf-8", errors="replace")
            vals.append(norm(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def spark_table(df):
    """A Spark result as (pyarrow table, names of its text columns)."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    cols = [F.col(c).cast("binary").alias(c) if c in text else F.col(c) for c in df.columns]
    return df.select(*cols).toArrow(), text


def assert_same(spark_df, duck_table) -> None:
    spark_tbl, text = spark_table(spark_df)
    assert spark_tbl.column_names == duck_table.column_names, (spark_tbl.column_names, duck_table.column_names)
    a, b = rows_of(spark_tbl, text), rows_of(duck_table)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark {x}\n duck  {y}"
