WITH shares AS (
    SELECT series, 'active_share' AS field, active.value / total.value AS value, ts
    FROM current_points active
    JOIN current_points total USING (series, ts)
    WHERE active.field = 'active_users' AND total.field = 'total_users' AND total.value > 0
)
SELECT unnest(series), field, value, ts
FROM (
    FROM shares
    UNION ALL
    SELECT series, field, value, ts FROM current_points ANTI JOIN shares USING (series, field, ts)
)
WHERE series.platform IS NOT NULL AND field <> 'fetch_seconds'
