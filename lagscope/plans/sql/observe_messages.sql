-- Observations (timestamp, key text) of both topics.
SELECT 'source' AS side, "timestamp", coalesce(TRY(decode(key)), regexp_replace(CAST(key AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS key FROM source_topic
UNION ALL
SELECT 'sink', "timestamp", coalesce(TRY(decode(key)), regexp_replace(CAST(key AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) FROM sink_topic
