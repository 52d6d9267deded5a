SELECT target_id,
       if(grouping(version) = 0, 'v', '-') || if(grouping(os_arch) = 0, 'a', '-')
           || if(grouping(sys_age) = 0, 's', '-') AS grain,
       version, os_arch AS arch, sys_age AS age, sum(hits)::BIGINT AS hits
FROM claimed_hits
WHERE is_newest
GROUP BY target_id, CUBE (version, os_arch, sys_age)
