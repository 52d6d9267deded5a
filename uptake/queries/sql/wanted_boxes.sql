-- The first box of each listing that has its target's name.
SELECT snapshot_id, target_id, org, item, ts,
       list_filter(
           json_extract(doc, '$.boxes[*]'),
           lambda box: json_type(box, '$.name') = 'VARCHAR' AND (box ->> '$.name') = item
       )[1] AS box
FROM good_answers
WHERE source = 'vagrantup'
