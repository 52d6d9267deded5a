SELECT measurement, host, platform, org, image, repo, ts,
       list(field ORDER BY field) AS field_names, list(value ORDER BY field) AS field_values
FROM current_points
GROUP BY ALL
