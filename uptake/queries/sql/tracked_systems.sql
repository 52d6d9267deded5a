-- The targets whose repository hits are counted, with the pattern for their names.
SELECT target_id, org, coalesce(nullif(query, ''), org) AS pattern
FROM targets
WHERE source = 'epel' AND org IS NOT NULL
