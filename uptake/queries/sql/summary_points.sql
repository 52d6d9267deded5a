WITH chosen AS (FROM current_points WHERE field = 'active_users')
SELECT unnest(series), field, value, ts FROM chosen
UNION ALL
SELECT unnest(series), 'active_users_mean', avg(value), day FROM chosen GROUP BY series, day
UNION ALL
SELECT unnest(series), 'active_users_max', max(value), day FROM chosen GROUP BY series, day
