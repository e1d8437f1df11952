-- Every source message as a relay row: key bytes and payload text.
SELECT key AS id, coalesce(TRY(decode(value)), regexp_replace(CAST(value AS VARCHAR), '\\x(?:[CD][0-9A-F]|E[0-9A-F](?:\\x[89AB][0-9A-F])?|F[0-4](?:\\x[89AB][0-9A-F]){0,2}|[0-9A-F]{2})', chr(65533), 'g')) AS value FROM source_topic
