-- First source write against first sink arrival per key.
WITH s AS (SELECT key, min("timestamp") AS first_source_ts FROM source_topic WHERE key IS NOT NULL GROUP BY key),
k AS (SELECT key, min("timestamp") AS first_sink_ts FROM sink_topic WHERE key IS NOT NULL GROUP BY key)
SELECT coalesce(TRY(decode(key)), regexp_replace(CAST(key AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS key, first_source_ts, first_sink_ts,
       (epoch_us(first_sink_ts) - epoch_us(first_source_ts)) // 1000 AS latency
FROM s JOIN k USING (key)
