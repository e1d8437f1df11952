-- Sink keys never written to the source topic.
SELECT coalesce(TRY(decode(key)), regexp_replace(CAST(key AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS key, count(*) AS sink_rows, min("timestamp") AS first_sink_ts,
       list_sort(list_distinct(list(topic))) AS sink_topics
FROM sink_topic k
WHERE key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM source_topic s WHERE s.key = k.key)
GROUP BY key
