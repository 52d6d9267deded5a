SELECT 'usage' AS measurement, 'collector.example' AS host, tags[3] AS platform, tags[4] AS org,
       tags[5] AS image, NULL::VARCHAR AS repo, field, value, ts, seq
FROM (
    SELECT seq,
           if(regexp_full_match(topic, '[\w.-]+(/[\w.-]+)*'), string_split(topic, '/'), []) AS tags
    FROM reject_messages
    WHERE regexp_full_match(topic, 'stats/usage(/[^/]*){4}')
)
JOIN event_time USING (seq)
JOIN decode_fields USING (seq)
WHERE ts IS NOT NULL
