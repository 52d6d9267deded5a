SELECT measurement, host, platform, org, image, repo, day,
       sum(if(value < previous / 2, value, value - previous)) AS increase, count(*) AS n_steps,
       count(*) FILTER (value < previous / 2) AS n_resets
FROM (
    SELECT *, lag(value) OVER (PARTITION BY series ORDER BY ts) AS previous
    FROM current_points
    WHERE field = 'pulls' AND value > 0
)
WHERE previous IS NOT NULL
GROUP BY ALL
