WITH ranked AS (
    SELECT *, hits / nullif(sum(hits) OVER (PARTITION BY weeknum), 0) AS share,
           rank() OVER (PARTITION BY weeknum ORDER BY hits DESC)::INT AS rank
    FROM system_hits
)
SELECT ranked.*, earlier.rank - ranked.rank AS rank_gain
FROM ranked
LEFT JOIN ranked earlier ON earlier.system = ranked.system AND earlier.weeknum = ranked.weeknum - 1
