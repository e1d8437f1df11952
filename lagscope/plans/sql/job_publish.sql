-- Every relay row as a message.
SELECT id AS key, value FROM relay_rows
