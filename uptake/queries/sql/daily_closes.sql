-- Each day's last value, and its gain over the day directly before.
WITH closes AS (
    SELECT series, field, day, arg_max(value, ts) AS close FROM current_points GROUP BY ALL
)
SELECT closes.*, closes.close - earlier.close AS gain
FROM closes
LEFT JOIN closes earlier
  ON earlier.series = closes.series AND earlier.field = closes.field
 AND earlier.day = closes.day - 1
