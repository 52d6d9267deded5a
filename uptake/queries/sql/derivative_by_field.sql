WITH moves AS (
    SELECT series, week_start, min(ts) AS first_ts, max(ts) AS last_ts,
           arg_max(value, ts) - arg_min(value, ts) AS variable_change
    FROM current_points
    WHERE field = 'stars'
    GROUP BY ALL
)
SELECT unnest(moves.series), a.field, moves.week_start, b.value - a.value AS field_change,
       variable_change, (b.value - a.value) / variable_change AS rate
FROM moves
JOIN current_points a ON a.series = moves.series AND a.ts = first_ts
JOIN current_points b ON b.series = moves.series AND b.ts = last_ts AND b.field = a.field
WHERE variable_change <> 0 AND a.field <> 'stars'
