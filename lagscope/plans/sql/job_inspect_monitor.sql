WITH rows AS (
  SELECT 'source' AS side, topic, key, timestamp FROM source_topic WHERE key IS NOT NULL
  UNION ALL SELECT 'sink', topic, key, timestamp FROM sink_topic WHERE key IS NOT NULL
), alone AS (
  SELECT key FROM rows GROUP BY key HAVING count(DISTINCT side) = 1
)
SELECT side, topic, (epoch_us((SELECT max(timestamp) FROM rows)) - epoch_us(timestamp)) // 3600000000 AS age_hours,
       count(*) AS rows, count(DISTINCT key) AS keys
FROM rows SEMI JOIN alone USING (key)
GROUP BY ALL
