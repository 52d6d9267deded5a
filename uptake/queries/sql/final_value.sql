WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY series, field ORDER BY ts) AS pause
    FROM current_points
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > INTERVAL 300 SECONDS)
               OVER (PARTITION BY series, field ORDER BY ts) AS run
    FROM marked
)
SELECT unnest(series), field, max(ts) AS ts, arg_max(value, ts) AS value, min(ts) AS run_start,
       count(*) AS n_points
FROM numbered
GROUP BY series, field, run
