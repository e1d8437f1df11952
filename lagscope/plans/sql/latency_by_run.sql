-- Source rows, pairs and exact p50/p99 per benchmark run.
WITH iv AS (
  SELECT run_id, source_topic, started_at AS s,
         least(lead(started_at) OVER (PARTITION BY source_topic ORDER BY started_at, run_id), stopped_at) AS e
  FROM bench_runs
), owned AS (
  SELECT t.*, iv.run_id FROM source_topic t LEFT JOIN iv
    ON t.topic = iv.source_topic AND t."timestamp" >= iv.s AND (iv.e IS NULL OR t."timestamp" < iv.e)
), pairs AS (
  SELECT o.run_id, (epoch_us(k."timestamp") - epoch_us(o."timestamp")) // 1000 AS latency
  FROM owned o JOIN sink_topic k ON o.key = k.key WHERE o.run_id IS NOT NULL
), rows_per_run AS (SELECT run_id, count(*) AS source_rows FROM owned WHERE run_id IS NOT NULL GROUP BY run_id),
stats AS (SELECT run_id, count(*) AS pairs, quantile_cont(latency, 0.5) AS p50_ms, quantile_cont(latency, 0.99) AS p99_ms
          FROM pairs GROUP BY run_id)
SELECT r.run_id, r.pipeline, coalesce(source_rows, 0) AS source_rows, coalesce(pairs, 0) AS pairs, p50_ms, p99_ms
FROM bench_runs r LEFT JOIN rows_per_run USING (run_id) LEFT JOIN stats USING (run_id)
