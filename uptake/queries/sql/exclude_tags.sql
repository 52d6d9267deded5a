SELECT measurement, host, platform, org, image, repo, count(DISTINCT seq) AS n_metrics
FROM ingest_metrics
GROUP BY ALL
