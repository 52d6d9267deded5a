SELECT measurement, name, json_type, count(*) AS n_messages, count(DISTINCT topic) AS n_topics,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM message_stream
JOIN route_measurements USING (seq, topic)
JOIN payload_members USING (seq)
GROUP BY ALL
