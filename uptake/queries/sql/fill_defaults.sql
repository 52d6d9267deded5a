SELECT if(trim(os_name, ' ') <> '', os_name, 'unknown') AS os_name, repo_tag, weeknum,
       coalesce(hits, 0) AS hits,
       if(trim(os_version, ' ') <> '', os_version, 'unknown') AS os_version,
       if(trim(os_variant, ' ') <> '', os_variant, 'unknown') AS os_variant,
       if(trim(os_arch, ' ') <> '', os_arch, 'unknown') AS os_arch,
       coalesce(sys_age, -1) AS sys_age
FROM countme
