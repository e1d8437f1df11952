-- Source messages of lake_append runs whose key never reached the relay table.
WITH iv AS (
  SELECT run_id, source_topic, started_at AS s,
         least(lead(started_at) OVER (PARTITION BY source_topic ORDER BY started_at, run_id), stopped_at) AS e
  FROM bench_runs
), owned AS (
  SELECT t.*, iv.run_id FROM source_topic t LEFT JOIN iv
    ON t.topic = iv.source_topic AND t."timestamp" >= iv.s AND (iv.e IS NULL OR t."timestamp" < iv.e)
)
SELECT o.topic, o.partition, o."offset", coalesce(TRY(decode(o.key)), regexp_replace(CAST(o.key AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS key, o.run_id
FROM owned o JOIN bench_runs r ON r.run_id = o.run_id
WHERE r.pipeline = 'lake_append' AND o.key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM relay_rows x WHERE x.id = o.key)
