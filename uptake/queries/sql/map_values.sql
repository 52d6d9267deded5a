SELECT seq, field, org, coalesce(org_map.project, org) AS project,
       if(org IS NULL, NULL, coalesce(org_map.project, 'other')) AS project_or_default
FROM points
LEFT JOIN org_map USING (org)
