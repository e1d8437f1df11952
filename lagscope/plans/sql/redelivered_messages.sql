-- Sink (topic, key) groups received more than once.
SELECT topic AS sink_topic, coalesce(TRY(decode(key)), regexp_replace(CAST(key AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS key, count(*) AS copies, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 1000 AS spread_ms,
       count(DISTINCT value) AS distinct_values
FROM sink_topic WHERE key IS NOT NULL GROUP BY topic, key HAVING count(*) >= 2
