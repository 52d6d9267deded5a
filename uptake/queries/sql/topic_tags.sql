WITH routed AS (
    SELECT topic, count(*) AS n_messages,
           CASE WHEN regexp_full_match(topic, 'stats/usage(/[^/]*){3}') THEN 'usage'
                WHEN regexp_full_match(
                    topic, 'stats/social(/distrowatch|/reddit|/github/[^/]*)?/[^/]*'
                ) THEN 'social' END AS measurement,
           CASE WHEN measurement IS NULL THEN 'dropped'
                WHEN regexp_full_match(topic, '[\w.-]+(/[\w.-]+)*') THEN 'tagged'
                ELSE 'untagged' END AS route,
           if(route = 'tagged', string_split(topic, '/'), []) AS tags
    FROM messages
    GROUP BY topic
)
SELECT topic, route, measurement, tags[3] AS platform, tags[4] AS org,
       if(measurement = 'usage', tags[5], NULL) AS image,
       if(measurement = 'social', tags[5], NULL) AS repo, n_messages
FROM routed
