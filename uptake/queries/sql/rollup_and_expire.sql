SELECT measurement, host, platform, org, image, repo, field,
       date_trunc(if(tier = 'raw', 'second', tier), ts)::TIMESTAMP AS period_start, tier,
       count(*) AS n_points, min(value) AS min_value, max(value) AS max_value,
       sum(value) AS sum_value, arg_max(value, ts) AS last_value
FROM (
    SELECT *, CASE WHEN day < DATE '2023-12-18' THEN 'day'
                   WHEN day < DATE '2024-01-08' THEN 'hour'
                   ELSE 'raw' END AS tier
    FROM current_points
)
GROUP BY ALL
