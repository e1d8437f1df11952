-- Pairs per sink topic and decimal order of magnitude of latency.
WITH pairs AS (
  SELECT s.key AS kb, s.topic AS source_topic, s.partition AS source_partition, s."offset" AS source_offset,
         s."timestamp" AS source_ts, k.topic AS sink_topic, k.partition AS sink_partition,
         k."offset" AS sink_offset, k."timestamp" AS sink_ts,
         (epoch_us(k."timestamp") - epoch_us(s."timestamp")) // 1000 AS latency
  FROM source_topic s JOIN sink_topic k ON s.key = k.key
)
SELECT sink_topic,
       CAST(CASE WHEN latency < 0 THEN -1 WHEN latency = 0 THEN 0 ELSE length(CAST(latency AS VARCHAR)) END AS INTEGER) AS bucket,
       count(*) AS pairs
FROM pairs GROUP BY ALL
