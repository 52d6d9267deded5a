WITH gains AS (
    SELECT series, field, day, gain, median(gain) OVER (PARTITION BY series, field) AS median_gain
    FROM daily_closes
    WHERE field IN ('pulls', 'stars', 'total_users') AND gain IS NOT NULL
), scaled AS (
    SELECT *, median(abs(gain - median_gain)) OVER (PARTITION BY series, field) AS mad
    FROM gains
    QUALIFY count(*) OVER (PARTITION BY series, field) >= 14
)
SELECT unnest(series), field, day, gain, median_gain, mad, (gain - median_gain) / mad AS score
FROM scaled
WHERE mad > 0 AND abs(gain - median_gain) > 6 * mad
