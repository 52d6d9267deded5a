WITH days AS (
    SELECT lower(series.org) AS org, day,
           sum(gain) FILTER (series.platform = 'dockerhub' AND field = 'pulls') AS pulls,
           sum(gain) FILTER (series.platform = 'github' AND field = 'stars') AS stars
    FROM daily_closes
    WHERE series.host = 'collector.example' AND series.org IS NOT NULL
    GROUP BY ALL
)
SELECT org, count(*) AS n_days,
       CASE WHEN count(DISTINCT pulls) > 1 AND count(DISTINCT stars) > 1
            THEN corr(pulls, stars) END AS correlation
FROM days
WHERE pulls IS NOT NULL AND stars IS NOT NULL
GROUP BY org
HAVING count(*) >= 7
