WITH counted AS (
    SELECT *, time_bucket(INTERVAL 30 SECONDS, ts) AS period_start,
           value - min(value) OVER (
               PARTITION BY measurement, host, platform, org, image, repo, field, period_start
           ) AS excess
    FROM ingest_metrics
    SEMI JOIN stream_drop_redeliveries USING (seq)
)
SELECT measurement, host, platform, org, image, repo, field, period_start, count(*) AS n_points,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       sum(value) AS sum_value, var_samp(excess) AS variance, stddev_samp(excess) AS stdev
FROM counted
GROUP BY ALL
