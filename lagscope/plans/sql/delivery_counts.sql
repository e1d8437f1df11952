-- Delivery accounting in one row.
WITH ledger AS (
  SELECT key, count(*) FILTER (WHERE side = 'source') AS m, count(*) FILTER (WHERE side = 'sink') AS n,
         min(ts) FILTER (WHERE side = 'source') AS first_source_ts, max(ts) FILTER (WHERE side = 'source') AS last_source_ts,
         min(ts) FILTER (WHERE side = 'sink') AS first_sink_ts
  FROM (SELECT 'source' AS side, key, "timestamp" AS ts FROM source_topic
        UNION ALL SELECT 'sink', key, "timestamp" FROM sink_topic)
  GROUP BY key
)
SELECT sum(m) AS source_rows, sum(n) AS sink_rows,
       coalesce(sum(m) FILTER (WHERE key IS NULL), 0) AS source_null_keys,
       coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS sink_null_keys,
       count(*) FILTER (WHERE key IS NOT NULL AND m > 0) AS source_keys,
       count(*) FILTER (WHERE key IS NOT NULL AND n > 0) AS sink_keys,
       count(*) FILTER (WHERE key IS NOT NULL AND m > 0 AND n > 0) AS matched_keys,
       count(*) FILTER (WHERE key IS NOT NULL AND m > 0 AND n = 0) AS lost_keys,
       count(*) FILTER (WHERE key IS NOT NULL AND m = 0 AND n > 0) AS sink_only_keys,
       count(*) FILTER (WHERE key IS NOT NULL AND n >= 2) AS redelivered_keys,
       coalesce(sum(m * n) FILTER (WHERE key IS NOT NULL), 0) AS pairs
FROM ledger
