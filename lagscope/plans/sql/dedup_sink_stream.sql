-- First arrival of each key on each sink topic.
WITH ranked AS (
  SELECT topic, key, partition, "offset", "timestamp",
         row_number() OVER (PARTITION BY topic, key ORDER BY "timestamp", partition, "offset") AS rn
  FROM sink_topic WHERE key IS NOT NULL
)
SELECT topic, coalesce(TRY(decode(key)), regexp_replace(CAST(key AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS key, partition, "offset", "timestamp" FROM ranked WHERE rn = 1
