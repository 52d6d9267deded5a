SELECT unnest(series), field, ts, coalesce(incoming.value, stored.value) AS value,
       stored.value AS old_value,
       CASE WHEN incoming.value IS NULL THEN 'kept'
            WHEN stored.value IS NULL THEN 'inserted'
            WHEN stored.value = incoming.value THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM current_points stored
FULL JOIN (
    SELECT struct_pack(measurement, host, platform, org, image, repo) AS series, field, ts, value
    FROM stream_resume
) incoming USING (series, field, ts)
