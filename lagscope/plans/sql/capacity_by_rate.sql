-- Exact p50/p99 per pipeline and configured rate.
WITH iv AS (
  SELECT run_id, source_topic, started_at AS s,
         least(lead(started_at) OVER (PARTITION BY source_topic ORDER BY started_at, run_id), stopped_at) AS e
  FROM bench_runs
), owned AS (
  SELECT t.*, iv.run_id FROM source_topic t LEFT JOIN iv
    ON t.topic = iv.source_topic AND t."timestamp" >= iv.s AND (iv.e IS NULL OR t."timestamp" < iv.e)
), pairs AS (
  SELECT r.pipeline, r.rows_per_second, o.run_id, (epoch_us(k."timestamp") - epoch_us(o."timestamp")) // 1000 AS latency
  FROM owned o JOIN sink_topic k ON o.key = k.key JOIN bench_runs r ON r.run_id = o.run_id
  WHERE r.pipeline IS NOT NULL
)
SELECT pipeline, rows_per_second, count(DISTINCT run_id) AS runs, count(*) AS pairs,
       quantile_cont(latency, 0.5) AS p50_ms, quantile_cont(latency, 0.99) AS p99_ms
FROM pairs GROUP BY pipeline, rows_per_second
