SELECT seq, topic, payload,
       CASE WHEN measurement IS NULL THEN 'unsubscribed'
            WHEN try(json_type(payload)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN ts IS NULL THEN 'bad_time'
            ELSE 'no_fields' END AS reason
FROM messages
JOIN topic_tags USING (topic)
JOIN event_time USING (seq)
ANTI JOIN ingest_metrics USING (seq)
