SELECT snapshot_id, target_id, t.source,
       CASE
           WHEN NOT coalesce(
               CASE WHEN t.source IN ('dockerhub', 'vagrantup', 'github')
                        THEN t.org IS NOT NULL AND t.item IS NOT NULL
                    WHEN t.source IN ('reddit', 'distrowatch') THEN t.org IS NOT NULL
                    WHEN t.source = 'mattermost' THEN t.item IS NOT NULL END,
               false
           ) THEN 'bad_target'
           WHEN ts IS NULL THEN 'fetch_failed'
           WHEN t.source = 'distrowatch'
               THEN if(snapshot_id IN (SELECT snapshot_id FROM ranking_winners),
                       'bad_cell', 'not_found')
           WHEN json_type(doc) IS DISTINCT FROM if(t.source = 'mattermost', 'ARRAY', 'OBJECT')
               THEN 'bad_body'
           WHEN snapshot_id IN (SELECT snapshot_id FROM wanted_boxes WHERE box IS NULL)
               THEN 'not_found'
           ELSE 'missing_key'
       END AS reason
FROM snapshots
LEFT JOIN targets t USING (target_id)
LEFT JOIN good_answers USING (snapshot_id, target_id)
WHERE snapshot_id NOT IN (SELECT snapshot_id FROM assign_topics)
