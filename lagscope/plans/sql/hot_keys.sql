-- Keys holding at least one percent of their topic's rows.
WITH sides AS (SELECT 'source' AS side, topic, key FROM source_topic UNION ALL SELECT 'sink', topic, key FROM sink_topic),
totals AS (SELECT side, topic, count(*) AS total FROM sides GROUP BY side, topic),
per_key AS (SELECT side, topic, key, count(*) AS rows FROM sides WHERE key IS NOT NULL GROUP BY side, topic, key)
SELECT side, topic, coalesce(TRY(decode(key)), regexp_replace(CAST(key AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS key, rows, rows / total AS share
FROM per_key JOIN totals USING (side, topic) WHERE rows >= 0.01 * total
