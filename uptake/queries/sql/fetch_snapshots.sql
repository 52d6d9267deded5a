WITH requests AS (
    SELECT target_id,
           CASE WHEN (org IS NOT NULL OR NOT contains(url_template, '{org}'))
                 AND (item IS NOT NULL OR NOT contains(url_template, '{item}'))
                THEN replace(replace(url_template, '{org}', coalesce(org, '')),
                             '{item}', coalesce(item, ''))
           END AS url
    FROM targets
    JOIN endpoints USING (source)
), latest AS (
    FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY target_id ORDER BY fetched_at DESC, snapshot_id DESC
    ) = 1
)
SELECT requests.target_id, url, status, strlen(body) AS body_bytes,
       CASE WHEN url IS NULL THEN 'bad_target'
            WHEN snapshot_id IS NULL THEN 'unreachable'
            ELSE error END AS error,
       TIMESTAMP '2024-02-01' AS fetched_at
FROM requests
LEFT JOIN latest ON latest.target_id = requests.target_id AND url IS NOT NULL
