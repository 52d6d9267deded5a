-- The first entry of each page that its target's pattern matches.
SELECT snapshot_id, target_id, org, rank, hits, ts
FROM good_answers
JOIN ranking_rows USING (snapshot_id)
WHERE org IS NOT NULL AND try(regexp_matches(name, '(?i)' || coalesce(nullif(query, ''), org)))
QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY pos) = 1
