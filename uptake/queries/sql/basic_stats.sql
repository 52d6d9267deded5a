SELECT measurement, host, platform, org, image, repo, field, day, count(*) AS n_points,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       sum(value) AS sum_value, var_samp(excess) AS variance, stddev_samp(excess) AS stdev
FROM (
    SELECT *, value - min(value) OVER (PARTITION BY series, field, day) AS excess
    FROM current_points
)
GROUP BY ALL
