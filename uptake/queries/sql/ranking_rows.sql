-- States the result for pages whose ranking table holds no other table and quotes its classes.
WITH tables AS (
    SELECT snapshot_id,
           list_filter(
               regexp_extract_all(body, '(?s)<table[^>]* class="News".*?(?:</table>|$)'),
               lambda markup: regexp_matches(markup, '<th[^>]*>Page Hit Ranking</th>')
           ) AS found
    FROM good_answers
    WHERE source = 'distrowatch'
), listed AS (
    SELECT snapshot_id,
           list_filter(
               string_split(array_to_string(found, ''), '<tr'),
               lambda markup: regexp_matches(markup, '<td[^>]* class="phr2"[^>]*>\s*<a[^>]*>')
           ) AS found
    FROM tables
), entries AS (
    SELECT snapshot_id, generate_subscripts(found, 1)::INT AS pos, unnest(found) AS markup
    FROM listed
)
SELECT snapshot_id, pos,
       replace(regexp_extract(markup, '"phr2"[^>]*>\s*<a[^>]*>([^<]*)', 1), '&amp;', '&') AS name,
       try_cast(regexp_extract(markup, '"phr1"[^>]*>\s*(\d{1,18})\s*(<|$)', 1) AS BIGINT) AS rank,
       try_cast(regexp_extract(markup, '"phr3"[^>]*>\s*(\d{1,18})\s*(<|$)', 1) AS BIGINT) AS hits
FROM entries
