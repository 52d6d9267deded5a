SELECT measurement, host, platform, org, image, repo, field, week_start, value, count(*) AS n_points
FROM current_points
WHERE field IN ('rank', 'open_issues', 'banned_users')
GROUP BY ALL
