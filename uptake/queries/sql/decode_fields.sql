SELECT seq, name AS field, try_cast(text AS DOUBLE) AS value
FROM payload_members
WHERE json_type = 'number'
