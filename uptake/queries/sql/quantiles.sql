WITH sorted AS (
    SELECT series, field, week_start, count(*) AS n, list(value ORDER BY value) AS v,
           unnest([25, 50, 75]) AS pct
    FROM current_points
    GROUP BY series, field, week_start
), placed AS (
    SELECT *, (n - 1) * pct / 100 + 1 AS h7,
           least(greatest(((3 * n + 1) * pct + 100) / 300, 1), n) AS h8,
           floor(h7)::BIGINT AS i7, floor(h8)::BIGINT AS i8
    FROM sorted
)
SELECT unnest(series), field, week_start, pct, n AS n_points,
       v[i7] + (h7 - i7) * (v[least(i7 + 1, n)] - v[i7]) AS r7,
       v[i8] + (h8 - i8) * (v[least(i8 + 1, n)] - v[i8]) AS r8
FROM placed
