-- The successful snapshots with their targets, and their bodies as JSON where they are that.
SELECT snapshot_id, target_id, source, org, item, query, body,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       date_trunc('second', make_timestamp(epoch_us(fetched_at))) AS ts,
       CASE WHEN json_valid(body) THEN body END::JSON AS doc
FROM snapshots
JOIN targets USING (target_id)
WHERE status BETWEEN 200 AND 299 AND error IS NULL
