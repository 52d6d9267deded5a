WITH closes AS (
    SELECT series, field, week_start, arg_max(value, ts) AS close_value
    FROM current_points
    WHERE field IN ('pulls', 'stars', 'total_users')
    GROUP BY ALL
), gains AS (
    SELECT closes.*, closes.close_value - earlier.close_value AS gain,
           gain / nullif(earlier.close_value, 0) AS growth
    FROM closes
    LEFT JOIN closes earlier
      ON earlier.series = closes.series AND earlier.field = closes.field
     AND earlier.week_start = closes.week_start - 7
)
SELECT unnest(series), field, week_start, close_value, gain, growth,
       avg(gain) OVER (
           PARTITION BY series, field ORDER BY week_start RANGE INTERVAL 21 DAYS PRECEDING
       ) AS mean_gain
FROM gains
