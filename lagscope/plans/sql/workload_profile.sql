-- Each run's source payloads against its generator settings.
WITH iv AS (
  SELECT run_id, source_topic, started_at AS s,
         least(lead(started_at) OVER (PARTITION BY source_topic ORDER BY started_at, run_id), stopped_at) AS e
  FROM bench_runs
), owned AS (
  SELECT t.*, iv.run_id FROM source_topic t LEFT JOIN iv
    ON t.topic = iv.source_topic AND t."timestamp" >= iv.s AND (iv.e IS NULL OR t."timestamp" < iv.e)
), parsed AS (
  SELECT run_id, split_part(decode(value), '|', 1) AS head FROM owned WHERE run_id IS NOT NULL AND value IS NOT NULL
), fields AS (
  SELECT run_id,
         CASE WHEN strpos(head, '-') > 0 THEN head[1:strpos(head, '-') - 1] ELSE head END AS code,
         CASE WHEN strpos(head, '-') > 0 THEN head[strpos(head, '-') + 1:] END AS status
  FROM parsed
), agg AS (
  SELECT f.run_id, count(*) AS rows,
         count(*) FILTER (WHERE NOT regexp_full_match(code, '[0-9]{1,9}')) AS bad_codes,
         count(*) FILTER (WHERE regexp_full_match(code, '[0-9]{1,9}')
                            AND (TRY_CAST(code AS BIGINT) < r.code1_min OR TRY_CAST(code AS BIGINT) > r.code1_max)) AS out_of_range,
         count(*) FILTER (WHERE status IS NULL) AS null_status,
         count(*) FILTER (WHERE status IS NOT NULL AND NOT list_contains(r.code2_values, status)) AS unknown_status
  FROM fields f JOIN bench_runs r USING (run_id) GROUP BY f.run_id
)
SELECT r.run_id, coalesce(agg.rows, 0) AS rows, coalesce(bad_codes, 0) AS bad_codes, coalesce(out_of_range, 0) AS out_of_range,
       coalesce(null_status, 0) AS null_status, coalesce(unknown_status, 0) AS unknown_status,
       CASE WHEN coalesce(agg.rows, 0) > 0 THEN null_status / agg.rows END AS null_status_share
FROM bench_runs r LEFT JOIN agg USING (run_id)
