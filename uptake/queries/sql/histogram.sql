WITH counted AS (
    SELECT series, field, week_start, if(border > 100, '+Inf', border::VARCHAR) AS le,
           count(*) FILTER (own_border = border) AS n_bucket,
           count(*) FILTER (own_border <= border) AS n_cumulative
    FROM (
        SELECT *, least(greatest(ceil(value / 10) * 10, 0), 110) AS own_border,
               unnest(range(0, 111, 10)) AS border
        FROM current_points
        WHERE field IN ('open_issues', 'active_users', 'rank')
    )
    GROUP BY ALL
)
SELECT unnest(series), field, week_start, le, n_bucket, n_cumulative,
       sum(n_cumulative) OVER (PARTITION BY series, field, le ORDER BY week_start)::BIGINT
           AS n_running
FROM counted
