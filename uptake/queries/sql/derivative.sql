WITH periods AS (
    SELECT series, field, date_trunc('hour', ts) AS period_start, count(*) AS n,
           min(struct_pack(ts, value)) AS opening, max(struct_pack(ts, value)) AS closing
    FROM current_points
    GROUP BY ALL
), rolled AS (
    SELECT *,
           if(lag(n) OVER w = 1 AND lag(period_start) OVER w >= period_start - INTERVAL 10 HOURS,
              lag(closing) OVER w, opening) AS origin
    FROM periods
    WINDOW w AS (PARTITION BY series, field ORDER BY period_start)
)
SELECT unnest(series), field, period_start, origin.ts AS from_ts, closing.ts AS to_ts,
       (closing.value - origin.value) / date_diff('second', origin.ts, closing.ts) AS rate
FROM rolled
WHERE origin.ts < closing.ts
