WITH migrated AS (
    SELECT if(measurement = 'usage', 'adoption', measurement) AS measurement, host, platform,
           org AS owner, image, repo, 'prod' AS env,
           if(field = 'pulls', 'downloads', field) AS field, value, ts, seq
    FROM write_points
)
FROM migrated
UNION ALL
SELECT * REPLACE ('code_' || measurement || '_copy' AS measurement, 'mirror' AS env)
FROM migrated
WHERE platform = 'github'
