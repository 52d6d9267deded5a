WITH taken AS (
    SELECT topic, payload, ts, date_diff('second', ts, date_trunc('second', received_at)) AS lag,
           max(ts) OVER (PARTITION BY topic ORDER BY seq) AS newest
    FROM message_stream
    JOIN (SELECT DISTINCT seq, ts FROM ingest_metrics) USING (seq)
)
SELECT topic, count(*) AS n_messages, count(*) - count(DISTINCT payload) AS n_redelivered,
       count(*) FILTER (ts < newest) AS n_out_of_order, count(*) FILTER (lag > 3600) AS n_late,
       median(lag) AS median_lag, max(lag) AS max_lag
FROM taken
GROUP BY topic
