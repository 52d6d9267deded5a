WITH published AS (
    SELECT topic, field, value, ts FROM stream_publish_snapshots
    UNION ALL
    SELECT topic, 'hits', hits, ts FROM weekly_usage
), routed AS (
    SELECT *, split_part(topic, '/', 2) AS measurement,
           if(regexp_full_match(topic, '[\w.-]+(/[\w.-]+)*'), string_split(topic, '/'), []) AS tags
    FROM published
    WHERE regexp_full_match(
        topic,
        'stats/(usage/[^/]*/[^/]*|social(/distrowatch|/reddit|/github/[^/]*)?)/[^/]*'
    )
)
SELECT measurement, 'collector.example' AS host, tags[3] AS platform, tags[4] AS org,
       if(measurement = 'usage', tags[5], NULL) AS image,
       if(measurement = 'social', tags[5], NULL) AS repo,
       field, max(value)::DOUBLE AS value, ts, count(*) AS n_writes
FROM routed
GROUP BY ALL
