WITH means AS (
    SELECT ts::DATE AS day, measurement, host, platform, org, image, repo, avg(value) AS mean_value
    FROM ingest_metrics
    SEMI JOIN stream_drop_redeliveries USING (seq)
    WHERE field = 'stars'
    GROUP BY ALL
)
SELECT day,
       row_number() OVER (
           PARTITION BY day
           ORDER BY mean_value DESC, measurement, host,
                    platform NULLS FIRST, org NULLS FIRST, image NULLS FIRST, repo NULLS FIRST
       )::INT AS rank,
       measurement, host, platform, org, image, repo, mean_value
FROM means
QUALIFY rank <= 10
