-- Delivery accounting per benchmark run.
WITH iv AS (
  SELECT run_id, source_topic, started_at AS s,
         least(lead(started_at) OVER (PARTITION BY source_topic ORDER BY started_at, run_id), stopped_at) AS e
  FROM bench_runs
), owned AS (
  SELECT t.*, iv.run_id FROM source_topic t JOIN iv
    ON t.topic = iv.source_topic AND t."timestamp" >= iv.s AND (iv.e IS NULL OR t."timestamp" < iv.e)
  WHERE t.key IS NOT NULL
), per_key AS (SELECT run_id, key, count(*) AS m FROM owned GROUP BY run_id, key),
sinks AS (SELECT key, count(*) AS n FROM sink_topic WHERE key IS NOT NULL GROUP BY key),
agg AS (
  SELECT run_id, sum(m) AS source_rows, count(*) AS source_keys,
         count(*) FILTER (WHERE coalesce(n, 0) > 0) AS matched_keys,
         count(*) FILTER (WHERE coalesce(n, 0) = 0) AS lost_keys,
         count(*) FILTER (WHERE coalesce(n, 0) >= 2) AS redelivered_keys,
         sum(m * coalesce(n, 0)) AS pairs
  FROM per_key LEFT JOIN sinks USING (key) GROUP BY run_id
)
SELECT r.run_id, r.pipeline, coalesce(source_rows, 0) AS source_rows, coalesce(source_keys, 0) AS source_keys,
       coalesce(matched_keys, 0) AS matched_keys, coalesce(lost_keys, 0) AS lost_keys,
       coalesce(redelivered_keys, 0) AS redelivered_keys, coalesce(pairs, 0) AS pairs,
       CASE WHEN source_keys > 0 THEN lost_keys / source_keys END AS lost_share
FROM bench_runs r LEFT JOIN agg USING (run_id)
