WITH means AS (
    SELECT day, series, measurement, host, platform, org, image, repo, avg(value) AS mean_value
    FROM current_points
    WHERE field = 'pulls'
    GROUP BY ALL
), ranked AS (
    SELECT direction, day, series, mean_value,
           row_number() OVER (
               PARTITION BY direction, day
               ORDER BY if(direction = 'top', -mean_value, mean_value), measurement, host,
                        platform NULLS FIRST, org NULLS FIRST, image NULLS FIRST, repo NULLS FIRST
           )::INT AS rank
    FROM (SELECT *, unnest(['top', 'bottom']) AS direction FROM means)
)
SELECT direction, day, rank, measurement, host, platform, org, image, repo, mean_value, ts, value
FROM ranked
JOIN current_points USING (series, day)
WHERE rank <= 10 AND field = 'pulls'
