-- Pairs whose sink payload bytes differ from the source payload.
WITH pairs AS (
  SELECT s.key AS kb, s.topic AS source_topic, s.partition AS source_partition, s."offset" AS source_offset,
         k.topic AS sink_topic, k.partition AS sink_partition, k."offset" AS sink_offset,
         s.value AS sv, k.value AS kv
  FROM source_topic s JOIN sink_topic k ON s.key = k.key
)
SELECT coalesce(TRY(decode(kb)), regexp_replace(CAST(kb AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS key, source_topic, source_partition, source_offset, sink_topic, sink_partition, sink_offset,
       coalesce(TRY(decode(sv)), regexp_replace(CAST(sv AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS source_value, coalesce(TRY(decode(kv)), regexp_replace(CAST(kv AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS sink_value
FROM pairs WHERE sv IS DISTINCT FROM kv
