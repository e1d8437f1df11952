-- First source write against first sink arrival per key.
WITH ledger AS (
  SELECT key, count(*) FILTER (WHERE side = 'source') AS m, count(*) FILTER (WHERE side = 'sink') AS n,
         min(ts) FILTER (WHERE side = 'source') AS first_source_ts, max(ts) FILTER (WHERE side = 'source') AS last_source_ts,
         min(ts) FILTER (WHERE side = 'sink') AS first_sink_ts
  FROM (SELECT 'source' AS side, key, "timestamp" AS ts FROM source_topic
        UNION ALL SELECT 'sink', key, "timestamp" FROM sink_topic)
  GROUP BY key
)
SELECT coalesce(TRY(decode(key)), regexp_replace(CAST(key AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS key, first_source_ts, first_sink_ts,
       (epoch_us(first_sink_ts) - epoch_us(first_source_ts)) // 1000 AS latency, m AS source_rows, n AS sink_rows
FROM ledger WHERE key IS NOT NULL AND m > 0 AND n > 0
