"""Hourly latency series per sink topic and what is read from them:
anomalous hours, level shifts and a short-term forecast.

The series are small (one row per topic and hour, whatever the message
volume), so the ordered steps run as window functions over them after the
pairs have been reduced by a distributed aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagscope.functions.columns import MICROS_PER_HOUR, floor_time
from lagscope.operators.latency import hour_of


def hourly_means(pairs: DataFrame) -> DataFrame:
    """(sink_topic, window_start, pairs, mean_ms) per UTC hour of sink arrival."""
    per_hour = pairs.withColumn("window_start", hour_of("sink_ts"))
    return per_hour.groupBy("sink_topic", "window_start").agg(
        F.count(F.lit(1)).alias("pairs"),
        (F.sum(F.col("latency").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1))).alias("mean_ms"),
    )


def anomalous_hours(hourly: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Hours whose mean lies more than ``sigmas`` population standard
    deviations above the mean of the topic's hourly means."""
    per_topic = hourly.groupBy("sink_topic").agg(
        (F.avg("mean_ms") + F.lit(sigmas) * F.stddev_pop("mean_ms")).alias("threshold_ms")
    )
    return (
        hourly.join(per_topic, "sink_topic")
        .where(F.col("mean_ms") > F.col("threshold_ms"))
        .select("sink_topic", "window_start", "pairs", "mean_ms", "threshold_ms")
    )


def bucket_means(pairs: DataFrame, width_micros: int) -> DataFrame:
    """(sink_topic, window_start, pairs, mean_ms) per bucket of sink arrival."""
    per_bucket = pairs.withColumn("window_start", floor_time("sink_ts", width_micros))
    return per_bucket.groupBy("sink_topic", "window_start").agg(
        F.count(F.lit(1)).alias("pairs"),
        (F.sum(F.col("latency").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1))).alias("mean_ms"),
    )


def level_shifts(series: DataFrame, span: int = 6, min_z: float = 4.0, floor_ms: float = 1.0) -> DataFrame:
    """Points of a topic's latency series where its level shifts.

    For each point, the ``span`` points before it and the ``span`` points
    from it on (points with pairs, in time order) are compared: the shift is
    the difference of their pair-weighted means and its standard error comes
    from the spread of the point means inside each side (at least
    ``floor_ms``).  A point is a change point when the shift exceeds
    ``min_z`` standard errors and is the strongest within ``span`` points,
    so one shift is reported once.
    """
    order = Window.partitionBy("sink_topic").orderBy("window_start")
    before = order.rowsBetween(-span, -1)
    after = order.rowsBetween(0, span - 1)
    weighted = F.col("mean_ms") * F.col("pairs")
    se = F.greatest(
        F.sqrt(F.col("var_before") / F.lit(span) + F.col("var_after") / F.lit(span)), F.lit(float(floor_ms))
    )
    scored = (
        series.withColumn("before_ms", F.sum(weighted).over(before) / F.sum("pairs").over(before))
        .withColumn("after_ms", F.sum(weighted).over(after) / F.sum("pairs").over(after))
        .withColumn("var_before", F.var_pop("mean_ms").over(before))
        .withColumn("var_after", F.var_pop("mean_ms").over(after))
        .withColumn("n_before", F.count(F.lit(1)).over(before))
        .withColumn("n_after", F.count(F.lit(1)).over(after))
        .where((F.col("n_before") == span) & (F.col("n_after") == span))
        .withColumn("shift_ms", F.col("after_ms") - F.col("before_ms"))
        .withColumn("z", F.col("shift_ms") / se)
    )
    local = order.rowsBetween(-span, span)
    return (
        scored.withColumn("strongest", F.max(F.abs("z")).over(local))
        .where((F.abs("z") > F.lit(min_z)) & (F.abs("z") == F.col("strongest")))
        .select("sink_topic", F.col("window_start").alias("change_at"), "before_ms", "after_ms", "shift_ms", "z")
    )


def linear_forecast(hourly: DataFrame, horizon_hours: int = 6) -> DataFrame:
    """Forecast each topic's hourly mean latency for the next hours.

    Fits an ordinary least-squares line of mean latency against time over the
    topic's hours with pairs, then extends it
    ``horizon_hours`` hours past the topic's last hour.  The band is the fit
    plus or minus twice the residual standard deviation.
    """
    t_hours = (F.unix_micros("window_start") / F.lit(MICROS_PER_HOUR)).alias("t")
    history = hourly.select("sink_topic", t_hours, "mean_ms")
    fit = history.groupBy("sink_topic").agg(
        F.regr_slope("mean_ms", "t").alias("slope"),
        F.regr_intercept("mean_ms", "t").alias("intercept"),
        F.avg("mean_ms").alias("level"),
        F.max("t").alias("last_t"),
        F.count(F.lit(1)).alias("hours"),
    )
    resid = (
        history.join(fit, "sink_topic")
        .withColumn(
            "_fit",
            F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("level")),
        )
        .groupBy("sink_topic")
        .agg(F.coalesce(F.stddev_pop(F.col("mean_ms") - F.col("_fit")), F.lit(0.0)).alias("resid_sd"))
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("step")
    ahead = fit.join(resid, "sink_topic").select("*", steps)
    t_next = F.col("last_t") + F.col("step")
    forecast = F.coalesce(F.col("intercept") + F.col("slope") * t_next, F.col("level"))
    return ahead.select(
        "sink_topic",
        F.timestamp_micros((t_next * F.lit(MICROS_PER_HOUR)).cast("long")).alias("window_start"),
        "step",
        forecast.alias("forecast_ms"),
        (forecast - 2 * F.col("resid_sd")).alias("lower_ms"),
        (forecast + 2 * F.col("resid_sd")).alias("upper_ms"),
        "hours",
    )
