-- Latest message per key; a null payload deletes the key.
WITH winners AS (
  SELECT key, arg_max(struct_pack(value := value, topic := topic, partition := partition, "offset" := "offset", ts := "timestamp"),
                      ("timestamp", topic, partition, "offset")) AS w
  FROM source_topic WHERE key IS NOT NULL GROUP BY key
)
SELECT key, coalesce(TRY(decode(w.value)), regexp_replace(CAST(w.value AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS value, w.topic AS topic, w.partition AS partition, w."offset" AS "offset", w.ts AS "timestamp"
FROM winners WHERE w.value IS NOT NULL
