-- Keys whose stored sample count differs from the pairs the topics give.
WITH src AS (SELECT coalesce(TRY(decode(key)), regexp_replace(CAST(key AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS key, count(*) AS m FROM source_topic WHERE key IS NOT NULL GROUP BY source_topic.key),
snk AS (SELECT coalesce(TRY(decode(key)), regexp_replace(CAST(key AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS key, count(*) AS n FROM sink_topic WHERE key IS NOT NULL GROUP BY sink_topic.key),
expected AS (SELECT key, m * n AS expected_pairs FROM src JOIN snk USING (key)),
stored AS (SELECT key, count(*) AS stored_rows, min(latency) AS stored_min_ms, max(latency) AS stored_max_ms
           FROM latency_samples GROUP BY key)
SELECT key, coalesce(stored_rows, 0) AS stored_rows, coalesce(expected_pairs, 0) AS expected_pairs, stored_min_ms, stored_max_ms
FROM stored FULL JOIN expected USING (key)
WHERE coalesce(stored_rows, 0) <> coalesce(expected_pairs, 0)
