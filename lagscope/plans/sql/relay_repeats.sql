-- Distinct relay rows held more than once.
SELECT id, value, count(*) AS copies FROM relay_rows GROUP BY id, value HAVING count(*) >= 2
