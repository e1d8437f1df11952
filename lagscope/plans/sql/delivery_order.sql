-- First deliveries per sink topic that a later message of their source partition overtook.
WITH origin AS (
  SELECT DISTINCT ON (key) key, topic, partition, "offset" AS sent
  FROM source_topic WHERE key IS NOT NULL ORDER BY key, "timestamp", topic, partition, "offset"
), delivery AS (
  SELECT key, topic AS sink_topic, partition AS p, min("offset") AS o FROM sink_topic WHERE key IS NOT NULL GROUP BY ALL
), scanned AS (
  SELECT sink_topic, sent, max(sent) OVER (PARTITION BY sink_topic, p, topic, partition ORDER BY o
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM delivery JOIN origin USING (key)
)
SELECT sink_topic, count(*) AS deliveries, count(*) FILTER (ahead > sent) AS overtaken,
       coalesce(max(ahead - sent) FILTER (ahead > sent), 0) AS max_behind
FROM scanned GROUP BY sink_topic
