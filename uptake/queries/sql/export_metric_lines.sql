-- States the result for values that DuckDB prints without an exponent.
SELECT seq,
       concat(
           measurement, ',host=' || host, ',image=' || image, ',org=' || org,
           ',platform=' || platform, ',repo=' || repo,
           ',topic=' || regexp_replace(topic, '[, =\\]', '\\\0', 'g'), ' ',
           string_agg(
               regexp_replace(field, '[, =\\]', '\\\0', 'g') || '='
                   || regexp_replace(value::VARCHAR, '\.0$', ''),
               ',' ORDER BY field
           ),
           ' ', epoch_us(ts)::HUGEINT * 1000
       ) AS line
FROM ingest_metrics
JOIN messages USING (seq)
GROUP BY seq, measurement, host, platform, org, image, repo, topic, ts
