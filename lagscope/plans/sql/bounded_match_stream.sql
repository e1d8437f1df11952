-- Pairs whose sink time is 0 to 60 s after the source time.
WITH pairs AS (
  SELECT s.key AS kb, s.topic AS source_topic, s.partition AS source_partition, s."offset" AS source_offset,
         s."timestamp" AS source_ts, k.topic AS sink_topic, k.partition AS sink_partition,
         k."offset" AS sink_offset, k."timestamp" AS sink_ts,
         (epoch_us(k."timestamp") - epoch_us(s."timestamp")) // 1000 AS latency
  FROM source_topic s JOIN sink_topic k ON s.key = k.key
)
SELECT coalesce(TRY(decode(kb)), regexp_replace(CAST(kb AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS key, source_topic, source_partition, source_offset, sink_topic, sink_partition, sink_offset, latency
FROM pairs WHERE epoch_us(sink_ts) - epoch_us(source_ts) BETWEEN 0 AND 60000000
