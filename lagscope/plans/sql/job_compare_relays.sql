-- Two pipelines at a time at every rate both were run at.
WITH iv AS (
  SELECT pipeline, rows_per_second, source_topic, started_at AS s,
         least(lead(started_at) OVER (PARTITION BY source_topic ORDER BY started_at, run_id), stopped_at) AS e
  FROM bench_runs
), owned AS (
  SELECT t.key, t."timestamp" AS ts, pipeline, rows_per_second
  FROM source_topic t JOIN iv ON t.topic = iv.source_topic AND t."timestamp" >= iv.s AND (iv.e IS NULL OR t."timestamp" < iv.e)
  WHERE t.key IS NOT NULL AND pipeline IS NOT NULL
), lost AS (
  SELECT pipeline, rows_per_second, avg((key NOT IN (SELECT key FROM sink_topic WHERE key IS NOT NULL))::INT) AS lost FROM owned GROUP BY ALL
), latency AS (
  SELECT pipeline, rows_per_second, (epoch_us(k."timestamp") - epoch_us(ts)) // 1000 AS ms, count(*) AS n
  FROM owned JOIN sink_topic k USING (key) GROUP BY ALL
), tail AS (
  SELECT pipeline, rows_per_second, quantile_cont(ms, 0.99) AS p99
  FROM (SELECT * FROM latency, range(n)) GROUP BY ALL
), faster AS (
  SELECT a.rows_per_second, a.pipeline AS a, b.pipeline AS b,
         sum(a.n * b.n * CASE WHEN b.ms < a.ms THEN 1.0 WHEN b.ms = a.ms THEN 0.5 ELSE 0 END)::DOUBLE / sum(a.n * b.n)::DOUBLE AS share
  FROM latency a JOIN latency b ON a.rows_per_second = b.rows_per_second AND a.pipeline < b.pipeline GROUP BY ALL
)
SELECT f.rows_per_second, a, b, ta.p99 AS a_p99_ms, tb.p99 AS b_p99_ms, share AS b_faster_share, la.lost AS a_lost_share, lb.lost AS b_lost_share
FROM faster f
JOIN tail ta ON (ta.pipeline, ta.rows_per_second) = (a, f.rows_per_second)
JOIN tail tb ON (tb.pipeline, tb.rows_per_second) = (b, f.rows_per_second)
JOIN lost la ON (la.pipeline, la.rows_per_second) = (a, f.rows_per_second)
JOIN lost lb ON (lb.pipeline, lb.rows_per_second) = (b, f.rows_per_second)
