-- Least-squares line of run p99 against configured rate, per pipeline.
WITH iv AS (
  SELECT run_id, source_topic, started_at AS s,
         least(lead(started_at) OVER (PARTITION BY source_topic ORDER BY started_at, run_id), stopped_at) AS e
  FROM bench_runs
), owned AS (
  SELECT t.*, iv.run_id FROM source_topic t LEFT JOIN iv
    ON t.topic = iv.source_topic AND t."timestamp" >= iv.s AND (iv.e IS NULL OR t."timestamp" < iv.e)
), run_pairs AS (
  SELECT r.pipeline, r.rows_per_second, o.run_id, (epoch_us(k."timestamp") - epoch_us(o."timestamp")) // 1000 AS latency
  FROM owned o JOIN sink_topic k ON o.key = k.key JOIN bench_runs r ON r.run_id = o.run_id
  WHERE r.pipeline IS NOT NULL
), per_run AS (
  SELECT pipeline, rows_per_second, run_id, quantile_cont(latency, 0.99) AS p99 FROM run_pairs GROUP BY ALL
)
SELECT pipeline, count(*) AS runs,
       CASE WHEN count(DISTINCT rows_per_second) >= 2 THEN regr_slope(p99, rows_per_second) END AS slope,
       CASE WHEN count(DISTINCT rows_per_second) >= 2 THEN regr_intercept(p99, rows_per_second) END AS intercept,
       CASE WHEN count(DISTINCT rows_per_second) >= 2 THEN regr_r2(p99, rows_per_second) END AS r2
FROM per_run GROUP BY pipeline
