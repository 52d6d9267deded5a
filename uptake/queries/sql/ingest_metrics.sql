SELECT measurement, 'collector.example' AS host, platform, org, image, repo, field, value, ts, seq
FROM messages
JOIN topic_tags USING (topic)
JOIN event_time USING (seq)
JOIN decode_fields USING (seq)
WHERE measurement IS NOT NULL AND ts IS NOT NULL
