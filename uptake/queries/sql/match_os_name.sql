SELECT target_id, os_name, hits, first_week, last_week,
       count(*) OVER (PARTITION BY os_name) AS n_targets
FROM tracked_systems
JOIN (
    SELECT os_name, coalesce(sum(hits), 0)::BIGINT AS hits,
           min(weeknum) AS first_week, max(weeknum) AS last_week
    FROM countme
    GROUP BY os_name
) ON lower(os_name) LIKE lower(pattern)
