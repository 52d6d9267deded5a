-- The accepted JSON answers, each with the list of its counters in its source's order.
WITH figures AS (
    SELECT *, json_extract(doc, '$[*]') AS listed,
           ['unique_user_count', 'daily_active_users', 'monthly_active_users',
            'inactive_user_count'] AS wanted
    FROM good_answers
    WHERE source = 'mattermost' AND json_type(doc) = 'ARRAY'
), members AS (
    SELECT snapshot_id, 'stats/usage/dockerhub/' || org || '/' || item AS topic,
           [doc -> '$.pull_count', doc -> '$.star_count'] AS found
    FROM good_answers
    WHERE source = 'dockerhub' AND json_keys(doc) @> ['pull_count', 'star_count']
    UNION ALL
    SELECT snapshot_id, 'stats/social/github/' || org || '/' || item,
           [doc -> '$.forks', doc -> '$.open_issues_count', doc -> '$.stargazers_count',
            doc -> '$.subscribers_count']
    FROM good_answers
    WHERE source = 'github'
      AND json_keys(doc) @> ['forks', 'open_issues_count', 'stargazers_count', 'subscribers_count']
    UNION ALL
    SELECT snapshot_id, 'stats/usage/vagrantup/' || org || '/' || item, [box -> '$.downloads']
    FROM wanted_boxes
    WHERE json_exists(box, '$.downloads')
    UNION ALL
    SELECT snapshot_id, 'stats/social/reddit/' || org,
           [doc -> '$.data.subscribers', if(is_exact, doc -> '$.data.active_user_count', NULL)]
    FROM (
        SELECT *,
               coalesce((doc -> '$.data.accounts_active_is_fuzzed')::VARCHAR, 'null')
                   IN ('false', 'null') AS is_exact
        FROM good_answers
    )
    WHERE source = 'reddit'
      AND json_keys(doc, '$.data') @> ['subscribers', 'accounts_active_is_fuzzed']
      AND (NOT is_exact OR json_exists(doc, '$.data.active_user_count'))
    UNION ALL
    SELECT snapshot_id, 'stats/social/' || item,
           [json_extract([f FOR f IN listed IF (f ->> '$.name') = name][-1], '$.value')
            FOR name IN wanted]
    FROM figures
    WHERE len([f FOR f IN listed
               IF NOT json_exists(f, '$.name')
               OR (list_contains(wanted, f ->> '$.name') AND NOT json_exists(f, '$.value'))]) = 0
)
SELECT snapshot_id, target_id, source, topic, ts,
       [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(v AS DOUBLE) % 1 = 0
             THEN try_cast(v AS BIGINT) END
        FOR v IN found] AS counters
FROM members
JOIN good_answers USING (snapshot_id)
WHERE topic IS NOT NULL
