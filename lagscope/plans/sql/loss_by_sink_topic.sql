-- Source rows, lost rows and rows over five seconds late per sink topic and minute of writing.
WITH iv AS (
  SELECT sink_topic, source_topic, started_at AS s,
         least(lead(started_at) OVER (PARTITION BY source_topic ORDER BY started_at, run_id), stopped_at) AS e
  FROM bench_runs
), arrival AS (
  SELECT topic AS sink_topic, key, min("timestamp") AS a FROM sink_topic WHERE key IS NOT NULL GROUP BY ALL
)
SELECT iv.sink_topic, time_bucket(INTERVAL 1 MINUTE, t."timestamp") AS minute_start, count(*) AS source_rows,
       count(*) FILTER (a IS NULL) AS lost_rows, count(*) FILTER (epoch_us(a) - epoch_us(t."timestamp") > 5000000) AS late_rows
FROM source_topic t
JOIN iv ON t.topic = iv.source_topic AND t."timestamp" >= iv.s AND (iv.e IS NULL OR t."timestamp" < iv.e)
LEFT JOIN arrival r ON r.sink_topic = iv.sink_topic AND r.key = t.key
WHERE t.key IS NOT NULL AND iv.sink_topic IS NOT NULL
GROUP BY ALL
