WITH source AS (
  SELECT *, count(*) OVER (PARTITION BY topic, date_trunc('second', timestamp)) AS load FROM source_topic
), pairs AS (
  SELECT k.topic AS sink_topic, (epoch_us(k.timestamp) - epoch_us(s.timestamp)) // 1000 AS latency,
         s.topic || '/' || s.partition AS source_partition, k.partition::VARCHAR AS sink_partition,
         coalesce(length(octet_length(s.value)::VARCHAR)::VARCHAR, 'none') AS payload, length(s.load::VARCHAR)::VARCHAR AS load
  FROM source s JOIN sink_topic k ON s.key = k.key
), judged AS (
  SELECT *, 100 * (rank() OVER (PARTITION BY sink_topic ORDER BY latency) - 1) >= 99 * count(*) OVER (PARTITION BY sink_topic) AS slow FROM pairs
), shares AS (
  SELECT sink_topic, count(*) FILTER (slow) / count(*) AS usual FROM judged GROUP BY sink_topic
), levels AS (
  SELECT sink_topic, slow, 'source_partition' AS trait, source_partition AS level FROM judged
  UNION ALL SELECT sink_topic, slow, 'sink_partition', sink_partition FROM judged
  UNION ALL SELECT sink_topic, slow, 'payload', payload FROM judged
  UNION ALL SELECT sink_topic, slow, 'load', load FROM judged
)
SELECT sink_topic, trait, level, count(*) AS pairs, count(*) FILTER (slow) AS slow_pairs,
       CASE WHEN usual > 0 THEN count(*) FILTER (slow) / count(*) / usual END AS lift
FROM levels JOIN shares USING (sink_topic)
GROUP BY sink_topic, trait, level, usual
