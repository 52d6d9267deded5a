SELECT seq, field, ts, strftime(ts, '%b') AS month,
       strftime(
           timezone('America/Los_Angeles', timezone('UTC', ts + INTERVAL 30 MINUTES)),
           '%Y-%m-%d %H'
       ) AS local_hour,
       epoch(ts)::BIGINT AS unix_s, epoch_ms(ts) AS unix_ms, epoch_us(ts) AS unix_us,
       try_cast(epoch_us(ts)::HUGEINT * 1000 AS BIGINT) AS unix_ns
FROM write_points
