SELECT measurement, host, platform, org, image, repo, field, arg_max(value, seq) AS value, ts,
       max(seq) AS seq, count(*) AS n_rows, count(DISTINCT value) AS n_values
FROM write_points
GROUP BY ALL
