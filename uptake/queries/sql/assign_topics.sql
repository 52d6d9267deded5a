SELECT snapshot_id, target_id, source, topic FROM json_counters
UNION ALL
SELECT snapshot_id, target_id, 'distrowatch', topic FROM ranking_lookup
