-- Exact interpolated p50 and p99 of all pair latencies, as one array row.
WITH pairs AS (
  SELECT s.key AS kb, s.topic AS source_topic, s.partition AS source_partition, s."offset" AS source_offset,
         s."timestamp" AS source_ts, k.topic AS sink_topic, k.partition AS sink_partition,
         k."offset" AS sink_offset, k."timestamp" AS sink_ts,
         (epoch_us(k."timestamp") - epoch_us(s."timestamp")) // 1000 AS latency
  FROM source_topic s JOIN sink_topic k ON s.key = k.key
)
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE [quantile_cont(latency, 0.5), quantile_cont(latency, 0.99)] END AS p50_p99_ms
FROM pairs
