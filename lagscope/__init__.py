"""lagscope: measure the end-to-end latency of streaming data pipelines on Spark.

A load producer publishes keyed messages to a source topic, a pipeline under
test relays them to a sink topic, and lagscope matches both ends by key to
report latency, delivery accounting and pipeline health.  Every job is a
DataFrame, Spark SQL or Structured Streaming plan; batch and streaming inputs
share the same column transforms.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
