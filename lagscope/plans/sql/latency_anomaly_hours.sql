-- Hours whose mean latency exceeds the topic's mean of hourly means by three standard deviations.
WITH pairs AS (
  SELECT s.key AS kb, s.topic AS source_topic, s.partition AS source_partition, s."offset" AS source_offset,
         s."timestamp" AS source_ts, k.topic AS sink_topic, k.partition AS sink_partition,
         k."offset" AS sink_offset, k."timestamp" AS sink_ts,
         (epoch_us(k."timestamp") - epoch_us(s."timestamp")) // 1000 AS latency
  FROM source_topic s JOIN sink_topic k ON s.key = k.key
), hourly AS (
  SELECT sink_topic, make_timestamp((epoch_us(sink_ts) // 3600000000) * 3600000000) AS window_start,
         count(*) AS pairs, avg(latency) AS mean_ms
  FROM pairs GROUP BY ALL
), bounds AS (SELECT sink_topic, avg(mean_ms) + 3 * stddev_pop(mean_ms) AS threshold_ms FROM hourly GROUP BY sink_topic)
SELECT sink_topic, window_start, pairs, mean_ms, threshold_ms FROM hourly JOIN bounds USING (sink_topic)
WHERE mean_ms > threshold_ms
