-- Pairs, mean and max latency per minute of sink arrival over bounded pairs.
WITH pairs AS (
  SELECT s.key AS kb, s.topic AS source_topic, s.partition AS source_partition, s."offset" AS source_offset,
         s."timestamp" AS source_ts, k.topic AS sink_topic, k.partition AS sink_partition,
         k."offset" AS sink_offset, k."timestamp" AS sink_ts,
         (epoch_us(k."timestamp") - epoch_us(s."timestamp")) // 1000 AS latency
  FROM source_topic s JOIN sink_topic k ON s.key = k.key
)
SELECT make_timestamp((epoch_us(sink_ts) // 60000000) * 60000000) AS window_start, sink_topic, count(*) AS pairs,
       avg(latency) AS mean_ms, max(latency) AS max_ms
FROM pairs WHERE epoch_us(sink_ts) - epoch_us(source_ts) BETWEEN 0 AND 60000000 GROUP BY ALL
