SELECT snapshot_id, target_id, topic, counters[1] AS total_users, counters[2] AS active_users,
       counters[3] AS monthly_active_users, counters[4] AS banned_users, ts
FROM json_counters
WHERE source = 'mattermost'
