WITH tagged AS (
    SELECT *, regexp_full_match(image, '-?\d+(\.\d+)?') AS has_version,
           max(value) FILTER (field = 'rank') OVER (PARTITION BY seq) AS rank
    FROM ingest_metrics
)
SELECT measurement, host, platform, org, if(has_version, NULL, image) AS image, repo,
       regexp_replace(rank::VARCHAR, '\.0$', '') AS rank, field, value, ts
FROM (
    FROM tagged WHERE field <> 'rank' AND (field <> 'version' OR has_version IS NOT TRUE)
    UNION ALL
    SELECT DISTINCT * REPLACE ('version' AS field, try_cast(image AS DOUBLE) AS value)
    FROM tagged
    WHERE has_version
)
