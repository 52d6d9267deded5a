SELECT DISTINCT measurement, host, platform, org, image, repo, ts, seq
FROM ingest_metrics
WHERE measurement = 'usage'
