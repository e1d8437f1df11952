-- Pairs, mean and exact p50/p99 per run and minute since the run started.
WITH iv AS (
  SELECT run_id, source_topic, started_at AS s,
         least(lead(started_at) OVER (PARTITION BY source_topic ORDER BY started_at, run_id), stopped_at) AS e
  FROM bench_runs
), owned AS (
  SELECT t.*, iv.run_id, iv.s AS run_start FROM source_topic t JOIN iv
    ON t.topic = iv.source_topic AND t."timestamp" >= iv.s AND (iv.e IS NULL OR t."timestamp" < iv.e)
), pairs AS (
  SELECT o.run_id, (epoch_us(o."timestamp") - epoch_us(o.run_start)) // 60000000 AS minute_of_run,
         (epoch_us(k."timestamp") - epoch_us(o."timestamp")) // 1000 AS latency
  FROM owned o JOIN sink_topic k ON o.key = k.key
)
SELECT run_id, minute_of_run, count(*) AS pairs, avg(latency) AS mean_ms,
       quantile_cont(latency, 0.5) AS p50_ms, quantile_cont(latency, 0.99) AS p99_ms
FROM pairs GROUP BY run_id, minute_of_run
