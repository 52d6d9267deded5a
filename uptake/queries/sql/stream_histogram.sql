SELECT measurement, host, platform, org, image, repo, field,
       if(border > 100, '+Inf', border::VARCHAR) AS le,
       count(*) FILTER (border > 100 OR value <= border) AS n_cumulative
FROM (SELECT *, unnest(range(0, 111, 10)) AS border FROM ingest_metrics)
WHERE field IN ('open_issues', 'active_users', 'rank')
GROUP BY ALL
