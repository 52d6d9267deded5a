SELECT snapshot_id, target_id, topic, counters[1] AS pulls, counters[2] AS stars, ts
FROM json_counters
WHERE source = 'dockerhub'
