SELECT snapshot_id, topic, ts, field, value
FROM (
    FROM image_stats
    UNION ALL BY NAME FROM box_stats
    UNION ALL BY NAME FROM repo_stats
    UNION ALL BY NAME FROM community_stats
    UNION ALL BY NAME FROM chat_stats
    UNION ALL BY NAME FROM ranking_lookup
)
UNPIVOT (value FOR field IN (
    pulls, stars, forks, open_issues, subscribers, total_users, active_users,
    monthly_active_users, banned_users, rank, hits
))
