-- Per topic at each end: nulls, non-UTF-8 keys, late rows and repeated offsets.
WITH sides AS (SELECT 'source' AS side, * FROM source_topic UNION ALL SELECT 'sink', * FROM sink_topic), scanned AS (
  SELECT *, max("timestamp") OVER (PARTITION BY side, topic, partition ORDER BY "offset"
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM sides
)
SELECT side, topic, count(*) AS rows, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE key IS NOT NULL AND TRY(decode(key)) IS NULL) AS bad_utf8_keys,
       count(*) FILTER (WHERE "timestamp" < prior_max) AS late_rows,
       count(*) - count(DISTINCT (partition, "offset")) AS repeated_offsets
FROM scanned GROUP BY side, topic
