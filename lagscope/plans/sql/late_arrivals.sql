-- Records older than a record at a lower offset of the same partition.
WITH sides AS (SELECT 'source' AS side, * FROM source_topic UNION ALL SELECT 'sink', * FROM sink_topic), scanned AS (
  SELECT side, topic, partition, "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY side, topic, partition ORDER BY "offset"
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM sides
)
SELECT side, topic, partition, "offset", "timestamp", (epoch_us(prior_max) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM scanned WHERE "timestamp" < prior_max
