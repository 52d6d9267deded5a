SELECT measurement, host, platform, org, image, repo, field,
       date_trunc('minute', ts) AS step_start, arg_max(value, ts) AS last_value,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       count(*) AS n_points
FROM current_points
GROUP BY ALL
