-- States the result for names whose characters each have a one-character upper and lower case.
SELECT os_name, ltrim(os_name, E'\t') AS left_trimmed, rtrim(os_name, E'\r\n') AS right_trimmed,
       trimmed, upper(trimmed) AS upper_name, lower(trimmed) AS lower_name,
       array_to_string(
           [upper(word[1]) || word[2:] FOR word IN string_split(lower(trimmed), ' ')], ' '
       ) AS title_name,
       regexp_replace(regexp_replace(trimmed, '^GNU/', ''), ' Linux$', '') AS bare_name,
       replace(trimmed, ':', '_') AS replaced, left(trimmed, 10) AS short_name,
       coalesce(
           CASE WHEN length(trimmed) >= 12 AND regexp_full_match(trimmed, '[A-Za-z0-9+/]+={0,2}')
                THEN try(decode(from_base64(trimmed))) END,
           trimmed
       ) AS decoded
FROM (SELECT DISTINCT os_name, trim(os_name, E' \t\r\n') AS trimmed FROM countme)
WHERE os_name IS NOT NULL
