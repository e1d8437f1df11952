-- Source payloads decoded into code and status.
WITH parsed AS (
  SELECT topic, partition, "offset", coalesce(TRY(decode(value)), regexp_replace(CAST(value AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS payload FROM source_topic WHERE value IS NOT NULL
), heads AS (
  SELECT *, split_part(payload, '|', 1) AS head, strpos(payload, '|') > 0 AS has_filler FROM parsed
), fields AS (
  SELECT *, CASE WHEN strpos(head, '-') > 0 THEN head[1:strpos(head, '-') - 1] ELSE head END AS code,
            CASE WHEN strpos(head, '-') > 0 THEN head[strpos(head, '-') + 1:] END AS status
  FROM heads
), checked AS (
  SELECT *, regexp_full_match(code, '[0-9]{1,9}') AND (status IS NULL OR length(status) > 0) AS valid FROM fields
)
SELECT topic, partition, "offset", CASE WHEN valid THEN TRY_CAST(code AS INTEGER) END AS code1,
       CASE WHEN valid THEN status END AS status, has_filler, valid
FROM checked
