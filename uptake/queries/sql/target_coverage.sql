WITH tag_sets AS (
    SELECT measurement, platform, org, image, repo,
           count(DISTINCT ts) AS n_polls, max(ts) AS last_ts
    FROM points
    GROUP BY ALL
)
SELECT target_id, measurement, platform, s.org, image, repo,
       CASE WHEN target_id IS NULL THEN 'unclaimed'
            WHEN n_polls IS NULL THEN 'missing'
            WHEN last_ts < TIMESTAMP '2024-01-15' - INTERVAL 26 HOUR THEN 'silent'
            ELSE 'live' END AS status,
       coalesce(n_polls, 0) AS n_polls, last_ts
FROM targets t
FULL JOIN tag_sets s ON CASE
    WHEN source = 'mattermost' THEN measurement = 'social' AND platform = item
    WHEN source = platform AND t.org = s.org THEN CASE
        WHEN source IN ('dockerhub', 'vagrantup') THEN measurement = 'usage' AND image = item
        WHEN source = 'epel' THEN measurement = 'usage'
        WHEN source = 'github' THEN measurement = 'social' AND repo = item
        WHEN source IN ('reddit', 'distrowatch') THEN measurement = 'social'
    END
END
