-- Payload byte sizes per topic at each end.
WITH sides AS (SELECT 'source' AS side, * FROM source_topic UNION ALL SELECT 'sink', * FROM sink_topic)
SELECT side, topic, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(min(octet_length(value)) AS INTEGER) AS min_bytes, CAST(max(octet_length(value)) AS INTEGER) AS max_bytes,
       avg(octet_length(value)) AS avg_bytes, quantile_cont(octet_length(value), 0.99) AS p99_bytes,
       count(*) FILTER (WHERE octet_length(value) > 1024) AS over_1kb
FROM sides GROUP BY side, topic
