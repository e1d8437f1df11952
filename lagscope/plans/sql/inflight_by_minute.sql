-- Most messages in flight at once per sink topic and minute, and those left when it ends.
WITH flight AS (
  SELECT k.topic AS sink_topic, w, min(k."timestamp") AS a
  FROM sink_topic k JOIN (SELECT key, min("timestamp") AS w FROM source_topic GROUP BY key) USING (key)
  GROUP BY k.topic, key, w HAVING min(k."timestamp") > w
), change AS (
  SELECT sink_topic, t, sum(n) AS n FROM (SELECT sink_topic, w AS t, 1 AS n FROM flight UNION ALL SELECT sink_topic, a, -1 FROM flight)
  GROUP BY ALL
), level AS (
  SELECT sink_topic, t, time_bucket(INTERVAL 1 MINUTE, t) AS m, sum(n) OVER (PARTITION BY sink_topic ORDER BY t) AS now, n FROM change
)
SELECT sink_topic, m AS minute_start,
       greatest(max(now), CASE WHEN min(t) > m THEN arg_min(now - n, t) END)::BIGINT AS peak, arg_max(now, t)::BIGINT AS left_over
FROM level GROUP BY sink_topic, m
