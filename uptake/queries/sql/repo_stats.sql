SELECT snapshot_id, target_id, topic, counters[1] AS forks, counters[2] AS open_issues,
       counters[3] AS stars, counters[4] AS subscribers, ts
FROM json_counters
WHERE source = 'github'
