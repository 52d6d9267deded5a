SELECT seq, topic, measurement
FROM messages
JOIN topic_tags USING (topic)
WHERE route <> 'dropped'
