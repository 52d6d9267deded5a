SELECT seq, topic, payload, make_timestamp(epoch_us(received_at)) AS received_at FROM messages
