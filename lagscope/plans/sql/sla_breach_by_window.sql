-- Share of pairs slower than 2000 ms per hour of sink arrival and sink topic.
WITH pairs AS (
  SELECT s.key AS kb, s.topic AS source_topic, s.partition AS source_partition, s."offset" AS source_offset,
         s."timestamp" AS source_ts, k.topic AS sink_topic, k.partition AS sink_partition,
         k."offset" AS sink_offset, k."timestamp" AS sink_ts,
         (epoch_us(k."timestamp") - epoch_us(s."timestamp")) // 1000 AS latency
  FROM source_topic s JOIN sink_topic k ON s.key = k.key
)
SELECT make_timestamp((epoch_us(sink_ts) // 3600000000) * 3600000000) AS window_start, sink_topic, count(*) AS pairs,
       count(*) FILTER (WHERE latency > 2000) AS breaches,
       count(*) FILTER (WHERE latency > 2000) / count(*) AS breach_share
FROM pairs GROUP BY ALL
