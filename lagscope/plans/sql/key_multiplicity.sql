-- Keys and pairs per combination of source and sink copy counts.
WITH ledger AS (
  SELECT key, count(*) FILTER (WHERE side = 'source') AS m, count(*) FILTER (WHERE side = 'sink') AS n,
         min(ts) FILTER (WHERE side = 'source') AS first_source_ts, max(ts) FILTER (WHERE side = 'source') AS last_source_ts,
         min(ts) FILTER (WHERE side = 'sink') AS first_sink_ts
  FROM (SELECT 'source' AS side, key, "timestamp" AS ts FROM source_topic
        UNION ALL SELECT 'sink', key, "timestamp" FROM sink_topic)
  GROUP BY key
)
SELECT m AS source_copies, n AS sink_copies, count(*) AS keys, count(*) * m * n AS pairs
FROM ledger WHERE key IS NOT NULL GROUP BY m, n
