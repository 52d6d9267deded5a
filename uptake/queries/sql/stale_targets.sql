WITH copies AS (
    SELECT target_id, snapshot_id, body, make_timestamp(epoch_us(fetched_at)) AS copied_at
    FROM snapshots
    WHERE status BETWEEN 200 AND 299 AND error IS NULL AND copied_at <= TIMESTAMP '2024-02-01'
    QUALIFY row_number() OVER (
        PARTITION BY target_id ORDER BY fetched_at DESC, snapshot_id DESC
    ) = 1
)
SELECT target_id, source,
       CASE WHEN snapshot_id IS NULL THEN 'missing'
            WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN copied_at < TIMESTAMP '2024-01-31' THEN 'outdated' END AS reason,
       snapshot_id, copied_at AS fetched_at
FROM targets
LEFT JOIN copies USING (target_id)
WHERE reason IS NOT NULL
