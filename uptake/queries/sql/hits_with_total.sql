SELECT target_id, org, version, sum(hits)::BIGINT AS hits
FROM claimed_hits
WHERE is_newest
GROUP BY ALL
UNION ALL
SELECT t.target_id, t.org, 'all', coalesce(sum(hits), 0)::BIGINT
FROM tracked_systems t
LEFT JOIN claimed_hits c ON c.target_id = t.target_id AND is_newest
GROUP BY t.target_id, t.org
