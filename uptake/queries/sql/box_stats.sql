SELECT snapshot_id, target_id, topic, counters[1] AS pulls, ts
FROM json_counters
WHERE source = 'vagrantup'
