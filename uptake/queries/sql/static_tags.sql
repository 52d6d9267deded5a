SELECT DISTINCT measurement, host, platform, org, image, repo, 'prod' AS env, ts, seq
FROM ingest_metrics
