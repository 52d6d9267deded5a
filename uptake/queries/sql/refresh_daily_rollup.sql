SELECT measurement, host, platform, org, image, repo, field, ts::DATE AS day,
       count(*) AS n_points, min(value) AS min_value, max(value) AS max_value,
       sum(value) AS sum_value, arg_max(value, ts) AS last_value,
       bool_or(outcome <> 'kept') AS touched
FROM upsert_points
GROUP BY ALL
