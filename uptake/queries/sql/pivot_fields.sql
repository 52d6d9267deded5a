SELECT *
FROM (SELECT measurement, host, platform, org, image, repo, ts, field, value FROM current_points)
PIVOT (max(value) FOR field IN (
    'pulls', 'stars', 'hits', 'forks', 'open_issues', 'subscribers', 'total_users',
    'active_users', 'monthly_active_users', 'banned_users', 'rank'
))
WHERE coalesce(
    pulls, stars, hits, forks, open_issues, subscribers, total_users,
    active_users, monthly_active_users, banned_users, rank
) IS NOT NULL
