-- Configured load against what each run's source topic received.
WITH iv AS (
  SELECT run_id, source_topic, started_at AS s,
         least(lead(started_at) OVER (PARTITION BY source_topic ORDER BY started_at, run_id), stopped_at) AS e
  FROM bench_runs
), owned AS (
  SELECT t.*, iv.run_id FROM source_topic t LEFT JOIN iv
    ON t.topic = iv.source_topic AND t."timestamp" >= iv.s AND (iv.e IS NULL OR t."timestamp" < iv.e)
), seen AS (
  SELECT run_id, count(*) AS observed_rows, count(DISTINCT key) AS distinct_keys,
         min("timestamp") AS first_ts, max("timestamp") AS last_ts
  FROM owned WHERE run_id IS NOT NULL GROUP BY run_id
)
SELECT r.run_id, r.rows AS nominal_rows, r.rows_per_second, coalesce(observed_rows, 0) AS observed_rows,
       coalesce(distinct_keys, 0) AS distinct_keys, first_ts, last_ts,
       CASE WHEN r.seconds <> 0 THEN coalesce(observed_rows, 0) / r.seconds END AS observed_rate,
       CASE WHEN r.seconds <> 0 AND r.rows_per_second <> 0 THEN coalesce(observed_rows, 0) / r.seconds / r.rows_per_second END AS rate_ratio
FROM bench_runs r LEFT JOIN seen USING (run_id)
