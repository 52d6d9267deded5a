SELECT * FROM message_stream QUALIFY seq = min(seq) OVER (PARTITION BY topic, payload)
