-- The top-level members of every payload that is a JSON object.
SELECT seq, name, value ->> '$' AS text,
       CASE json_type(value)
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'number'
           WHEN 'UBIGINT' THEN 'number'
           WHEN 'DOUBLE' THEN 'number'
           ELSE coalesce(lower(json_type(value)), 'null')
       END AS json_type
FROM (
    SELECT seq, unnest(json_keys(doc)) AS name, unnest(json_extract(doc, '$.*')) AS value
    FROM (SELECT seq, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc FROM messages)
    WHERE json_type(doc) = 'OBJECT'
)
