-- Ranges of offsets missing inside each topic partition.
WITH sides AS (SELECT 'source' AS side, * FROM source_topic UNION ALL SELECT 'sink', * FROM sink_topic), present AS (SELECT DISTINCT side, topic, partition, "offset" FROM sides),
stepped AS (SELECT *, lead("offset") OVER (PARTITION BY side, topic, partition ORDER BY "offset") AS nxt FROM present)
SELECT side, topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM stepped WHERE nxt - "offset" > 1
