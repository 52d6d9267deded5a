-- Each release repository row once for every target that claims it.
SELECT target_id, org, weeknum, repo_tag, version, os_arch, sys_age, coalesce(hits, 0) AS hits,
       weeknum = (SELECT max(weeknum) FROM countme) AS is_newest
FROM tracked_systems
JOIN repo_version ON lower(os_name) LIKE lower(pattern)
