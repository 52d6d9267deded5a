SELECT snapshot_id, target_id, topic, counters[1] AS total_users, counters[2] AS active_users, ts
FROM json_counters
WHERE source = 'reddit'
