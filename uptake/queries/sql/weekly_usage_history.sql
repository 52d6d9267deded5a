WITH sums AS (
    SELECT target_id, org, weeknum, version, sum(hits)::BIGINT AS hits
    FROM claimed_hits
    WHERE weeknum IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT target_id, org, weeknum, 'all', coalesce(sum(hits), 0)::BIGINT
    FROM (
        SELECT target_id, org, unnest((SELECT list(DISTINCT weeknum) FROM countme)) AS weeknum
        FROM tracked_systems
    )
    LEFT JOIN claimed_hits USING (target_id, org, weeknum)
    WHERE weeknum IS NOT NULL
    GROUP BY target_id, org, weeknum
)
SELECT s.target_id, s.org, s.weeknum, DATE '1970-01-05' + 7 * s.weeknum AS week_start,
       s.version, s.hits, s.hits / nullif(total.hits, 0) AS share,
       s.hits - earlier.hits AS hits_change
FROM sums s
JOIN sums total
  ON total.target_id = s.target_id AND total.weeknum = s.weeknum AND total.version = 'all'
LEFT JOIN sums earlier
  ON earlier.target_id = s.target_id AND earlier.weeknum = s.weeknum - 1
 AND earlier.version = s.version
