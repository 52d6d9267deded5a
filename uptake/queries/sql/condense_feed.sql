WITH dated AS (
    SELECT *, ts::DATE AS day, struct_pack(measurement, platform, org) AS tag_group
    FROM stream_resume
), leaders AS (
    SELECT day, tag_group
    FROM dated
    WHERE field IN ('pulls', 'stars')
    GROUP BY day, field, tag_group, measurement, platform, org
    QUALIFY row_number() OVER (
        PARTITION BY day, field
        ORDER BY avg(value) DESC, measurement, platform NULLS FIRST, org NULLS FIRST
    ) <= 10
), bordered AS (
    SELECT *, unnest(CASE
        WHEN measurement = 'usage' THEN [1000, 100000, 10000000, NULL]
        WHEN field IN ('open_issues', 'subscribers') THEN list_append(range(0, 101, 10), NULL)
    END) AS border
    FROM dated
    SEMI JOIN leaders USING (day, tag_group)
), daily AS (
    SELECT measurement, host, platform, org, image, repo, field, day,
           coalesce(border::VARCHAR, '+Inf') AS le,
           count(*) FILTER (border IS NULL OR value <= border) AS n
    FROM bordered
    GROUP BY ALL
)
SELECT * EXCLUDE (n), sum(n) OVER (
    PARTITION BY measurement, host, platform, org, image, repo, field, le ORDER BY day
)::BIGINT AS n_points
FROM daily
