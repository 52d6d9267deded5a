SELECT measurement, host, platform, org, if('image' IN present[:3], image, NULL) AS image,
       if('repo' IN present[:3], repo, NULL) AS repo, field, value, ts, seq,
       len(present[4:])::INT AS n_dropped
FROM (
    SELECT *,
           [tag[1] FOR tag IN [['platform', platform], ['org', org], ['host', host],
                               ['image', image], ['repo', repo]]
            IF tag[2] IS NOT NULL] AS present
    FROM write_points
)
