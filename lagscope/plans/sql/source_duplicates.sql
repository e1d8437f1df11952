-- Source (topic, key) groups written more than once.
SELECT topic, coalesce(TRY(decode(key)), regexp_replace(CAST(key AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS key, count(*) AS copies, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(DISTINCT value) AS distinct_values
FROM source_topic WHERE key IS NOT NULL GROUP BY topic, key HAVING count(*) >= 2
