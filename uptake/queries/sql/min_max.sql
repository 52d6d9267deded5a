SELECT measurement, host, platform, org, image, repo, field, week_start,
       min(value) AS min_value, max(value) AS max_value
FROM current_points
GROUP BY ALL
