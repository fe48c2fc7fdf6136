-- Fragment: project membership from the id lists, and each listed instance's owner.
members AS (SELECT DISTINCT project_id, unnest(instances) AS instance_id FROM projects),
owner AS (
    SELECT instance_id, min(project_id) AS project_id, count(*) AS projects
    FROM members GROUP BY instance_id
)
