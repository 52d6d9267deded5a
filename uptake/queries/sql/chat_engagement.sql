WITH polls AS (
    SELECT *, date_trunc('week', ts)::DATE AS week_start
    FROM pivot_fields
    WHERE measurement = 'social' AND platform IS NOT NULL AND org IS NULL
      AND total_users + active_users + monthly_active_users + banned_users IS NOT NULL
    QUALIFY ts = max(ts) OVER (PARTITION BY host, platform, image, repo, ts::DATE)
)
SELECT measurement, host, platform, org, image, repo, week_start, count(*)::INT AS n_days,
       sum(active_users) / nullif(sum(monthly_active_users), 0) AS stickiness,
       sum(monthly_active_users) / nullif(sum(total_users), 0) AS active_share,
       sum(banned_users) / nullif(sum(total_users), 0) AS banned_share
FROM polls
GROUP BY ALL
