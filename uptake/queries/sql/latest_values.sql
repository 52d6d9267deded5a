SELECT measurement, host, platform, org, image, repo, field, max(ts) AS ts,
       arg_max(value, ts) AS value,
       date_diff('second', max(ts), TIMESTAMP '2024-01-10 12:00:00') AS age_seconds,
       arg_max(value, ts)
           - arg_max(value, ts) FILTER (ts <= TIMESTAMP '2024-01-03 12:00:00') AS week_change
FROM current_points
WHERE ts <= TIMESTAMP '2024-01-10 12:00:00'
GROUP BY ALL
