-- Source messages with no sink arrival of the same key within 0 to 60 s.
SELECT topic, partition, "offset", coalesce(TRY(decode(key)), regexp_replace(CAST(key AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS key, "timestamp" FROM source_topic s
WHERE key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM sink_topic k WHERE k.key = s.key
    AND epoch_us(k."timestamp") - epoch_us(s."timestamp") BETWEEN 0 AND 60000000)
