-- The last write of each point, with its series as one value and its day and week.
SELECT *, struct_pack(measurement, host, platform, org, image, repo) AS series,
       ts::DATE AS day, date_trunc('week', ts)::DATE AS week_start
FROM write_points
QUALIFY row_number() OVER (
    PARTITION BY measurement, host, platform, org, image, repo, field, ts ORDER BY seq DESC
) = 1
