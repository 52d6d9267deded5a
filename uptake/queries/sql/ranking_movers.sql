WITH daily AS (
    SELECT name, fetched_at::DATE AS day, rank, hits
    FROM ranking_rows
    JOIN good_answers USING (snapshot_id)
    WHERE rank IS NOT NULL AND hits IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY name, fetched_at::DATE ORDER BY fetched_at DESC, snapshot_id DESC, pos
    ) = 1
)
SELECT daily.*, earlier.rank - daily.rank AS rank_gain, daily.hits - earlier.hits AS hits_change
FROM daily
LEFT JOIN daily earlier ON earlier.name = daily.name AND earlier.day = daily.day - 1
