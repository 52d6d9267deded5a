WITH latest AS (
    SELECT series, platform, org, image, field, arg_max(value, ts) AS value
    FROM current_points
    WHERE host = 'collector.example' AND org IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(org_map.project, lower(org)) AS project, count(DISTINCT series) AS n_series,
       sum(value) FILTER (platform = 'dockerhub' AND field = 'pulls') AS image_pulls,
       sum(value) FILTER (platform = 'vagrantup' AND field = 'pulls') AS box_pulls,
       sum(value) FILTER (platform = 'github' AND field = 'stars') AS repo_stars,
       sum(value) FILTER (platform = 'reddit' AND field = 'total_users') AS members,
       sum(value) FILTER (platform = 'epel' AND field = 'hits' AND image = 'all') AS weekly_hits,
       min(value) FILTER (platform = 'distrowatch' AND field = 'rank') AS best_rank
FROM latest
LEFT JOIN org_map USING (org)
GROUP BY 1
