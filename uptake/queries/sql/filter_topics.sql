SELECT * FROM message_stream SEMI JOIN route_measurements USING (seq)
