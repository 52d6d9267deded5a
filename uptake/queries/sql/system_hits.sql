-- Release repository hits for each week and cleaned system name.
SELECT weeknum, lower(trim(os_name, E' \t\r\n')) AS system, coalesce(sum(hits), 0)::BIGINT AS hits
FROM filter_release_repos
WHERE weeknum IS NOT NULL AND trim(os_name, E' \t\r\n') <> ''
GROUP BY ALL
