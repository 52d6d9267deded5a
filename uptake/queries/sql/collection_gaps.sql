SELECT unnest(series), ts AS gap_start, gap_end,
       date_diff('second', ts, coalesce(gap_end, TIMESTAMP '2024-01-15')) AS gap_seconds
FROM (
    SELECT *, lead(ts) OVER (PARTITION BY series ORDER BY ts) AS gap_end
    FROM (SELECT DISTINCT series, ts FROM current_points WHERE ts < TIMESTAMP '2024-01-15')
)
WHERE gap_seconds > 26 * 3600
