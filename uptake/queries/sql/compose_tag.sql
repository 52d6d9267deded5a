SELECT seq, field, concat(host, ':', platform, '.', org, '.', image, repo) AS label FROM points
