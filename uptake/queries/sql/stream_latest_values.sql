SELECT measurement, host, platform, org, image, repo, field, ts, value, seq
FROM ingest_metrics
QUALIFY row_number() OVER (
    PARTITION BY measurement, host, platform, org, image, repo, field ORDER BY ts DESC, seq DESC
) = 1
