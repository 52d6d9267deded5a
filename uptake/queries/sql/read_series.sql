SELECT measurement, host, platform, org, image, repo, ts, value
FROM current_points
WHERE measurement = 'usage' AND platform = 'dockerhub' AND field = 'pulls'
  AND ts >= TIMESTAMP '2023-12-11 06:00:00' AND ts < TIMESTAMP '2023-12-25 18:00:00'
