"""Values at the edge of what the jobs accept; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from lagscope.functions.payload import payload_fields
from lagscope.operators.anomaly import linear_forecast
from lagscope.plans import latency, streams
from lagscope.plans.tables import sink_topic


def test_a_code_with_a_line_break_is_malformed(spark):
    rows = spark.createDataFrame([("150",), ("150\n",), ("150\n-online",), ("150-online",)], "t string")
    assert [r.v for r in rows.select(payload_fields(F.col("t"))["valid"].alias("v")).collect()] == [True, False, False, True]


def test_forecast_follows_a_straight_line_through_all_hours(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("t", start + dt.timedelta(hours=h), 100.0 + 2 * h) for h in range(100)]
    ahead = linear_forecast(spark.createDataFrame(rows, "sink_topic string, window_start timestamp, mean_ms double"), 2).orderBy("step").collect()
    assert [(round(r.forecast_ms, 6), r.hours) for r in ahead] == [(300.0, 100), (302.0, 100)]


def test_sql_report_equals_the_dataframe_report(spark, sf0001):
    assert latency.latency_sql(spark, sf0001).collect() == latency.job_report(spark, sf0001).collect()
