-- Exact p50/p99 of first-delivery latency over matched keys.
WITH ledger AS (
  SELECT key, count(*) FILTER (WHERE side = 'source') AS m, count(*) FILTER (WHERE side = 'sink') AS n,
         min(ts) FILTER (WHERE side = 'source') AS first_source_ts, max(ts) FILTER (WHERE side = 'source') AS last_source_ts,
         min(ts) FILTER (WHERE side = 'sink') AS first_sink_ts
  FROM (SELECT 'source' AS side, key, "timestamp" AS ts FROM source_topic
        UNION ALL SELECT 'sink', key, "timestamp" FROM sink_topic)
  GROUP BY key
), firsts AS (
  SELECT (epoch_us(first_sink_ts) - epoch_us(first_source_ts)) // 1000 AS latency
  FROM ledger WHERE key IS NOT NULL AND m > 0 AND n > 0
)
SELECT count(*) AS keys, quantile_cont(latency, 0.5) AS p50_ms, quantile_cont(latency, 0.99) AS p99_ms FROM firsts
