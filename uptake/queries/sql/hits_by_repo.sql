SELECT target_id, org, repo_tag, sum(hits)::BIGINT AS hits
FROM claimed_hits
WHERE is_newest
GROUP BY ALL
