-- Rows per UTC minute on every topic at each end.
WITH sides AS (SELECT 'source' AS side, * FROM source_topic UNION ALL SELECT 'sink', * FROM sink_topic)
SELECT side, topic, make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS minute_start, count(*) AS rows
FROM sides GROUP BY ALL
