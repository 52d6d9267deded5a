SELECT snapshot_id, topic, ts, name, value
FROM (FROM repo_stats UNION ALL BY NAME FROM chat_stats)
UNPIVOT (value FOR name IN (
    forks, open_issues, stars, subscribers,
    total_users, active_users, monthly_active_users, banned_users
))
