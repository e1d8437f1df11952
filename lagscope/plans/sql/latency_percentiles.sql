-- Pair count and exact interpolated p50 and p99 over all pairs.
WITH pairs AS (
  SELECT (epoch_us(k."timestamp") - epoch_us(s."timestamp")) // 1000 AS latency
  FROM source_topic s JOIN sink_topic k ON s.key = k.key
)
SELECT count(*) AS pairs, quantile_cont(latency, 0.5) AS p50_ms, quantile_cont(latency, 0.99) AS p99_ms FROM pairs
