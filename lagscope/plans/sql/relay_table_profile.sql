-- Health profile of the relay table in one row.
SELECT count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT DISTINCT id, value FROM relay_rows)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, value FROM relay_rows)) AS repeated_rows,
       CAST(max(length(value)) AS INTEGER) AS max_value_chars
FROM relay_rows
