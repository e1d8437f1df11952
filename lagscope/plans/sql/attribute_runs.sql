-- The run that produced every source row.
WITH iv AS (
  SELECT run_id, source_topic, started_at AS s,
         least(lead(started_at) OVER (PARTITION BY source_topic ORDER BY started_at, run_id), stopped_at) AS e
  FROM bench_runs
), owned AS (
  SELECT t.*, iv.run_id FROM source_topic t LEFT JOIN iv
    ON t.topic = iv.source_topic AND t."timestamp" >= iv.s AND (iv.e IS NULL OR t."timestamp" < iv.e)
)
SELECT topic, partition, "offset", run_id FROM owned
