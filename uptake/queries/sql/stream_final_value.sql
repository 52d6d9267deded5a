WITH marked AS (
    SELECT *, struct_pack(measurement, host, platform, org, image, repo) AS series,
           ts - lag(ts) OVER (PARTITION BY series, field ORDER BY ts) AS pause
    FROM stream_resume
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > INTERVAL 300 SECONDS)
               OVER (PARTITION BY series, field ORDER BY ts) AS run
    FROM marked
)
SELECT unnest(series), field, min(ts) AS run_start, max(ts) AS ts, arg_max(value, ts) AS value
FROM numbered
GROUP BY series, field, run
