SELECT *, n_fetches / sum(n_fetches) OVER (PARTITION BY source, day) AS share
FROM (
    SELECT source, make_timestamp(epoch_us(fetched_at))::DATE AS day,
           if(error IS NOT NULL OR status IS NULL, 'error', (status // 100) || 'xx') AS outcome,
           count(*) AS n_fetches, count(DISTINCT target_id) AS n_targets,
           coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
    FROM snapshots
    LEFT JOIN targets USING (target_id)
    GROUP BY ALL
)
