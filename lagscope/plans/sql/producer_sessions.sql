-- Bursts of activity per source topic, split by five silent minutes.
WITH ordered AS (
  SELECT topic, "timestamp", lag("timestamp") OVER (PARTITION BY topic ORDER BY "timestamp") AS prev FROM source_topic
), marked AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) >= 300000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY topic ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid
  FROM ordered
)
SELECT topic, min("timestamp") AS session_start, make_timestamp(epoch_us(max("timestamp")) + 300000000) AS session_end,
       count(*) AS rows
FROM marked GROUP BY topic, sid
