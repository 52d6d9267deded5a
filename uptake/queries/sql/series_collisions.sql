WITH slots AS (
    SELECT DISTINCT topic, measurement, field, ts,
           count(DISTINCT topic) OVER slot AS n_writers, arg_max(topic, seq) OVER slot AS winner
    FROM ingest_metrics
    JOIN messages USING (seq)
    WHERE coalesce(platform, org, image, repo) IS NULL
    WINDOW slot AS (PARTITION BY measurement, field, ts)
)
SELECT topic, measurement, count(*) AS n_slots, count(*) FILTER (n_writers > 1) AS n_shared,
       count(*) FILTER (winner <> topic) AS n_lost
FROM slots
GROUP BY ALL
