WITH RECURSIVE names AS (
    SELECT org AS name FROM org_map
    UNION SELECT project FROM org_map
    UNION SELECT org FROM targets WHERE org IS NOT NULL
), links AS (
    SELECT org AS one, project AS other FROM org_map
    UNION SELECT project, org FROM org_map
    UNION SELECT a.name, b.name FROM names a JOIN names b ON lower(a.name) = lower(b.name)
), reachable AS (
    SELECT name, name AS reached FROM names
    UNION
    SELECT name, other FROM reachable JOIN links ON one = reached
)
SELECT name, min(reached) AS group_name, count(*) AS n_names FROM reachable GROUP BY name
