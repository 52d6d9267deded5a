SELECT measurement, host, platform, org, image, repo, field,
       arg_max(value, seq) AS value, ts, max(seq) AS seq, count(*) AS n_writes
FROM ingest_metrics
GROUP BY ALL
