-- Membership in effect at the given instant, after the change feed up to then.
WITH feed AS (
    SELECT DISTINCT ON (update_id) * FROM project_updates WHERE updated_at <= $membership_at ORDER BY update_id
),
winner AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY updated_at DESC, update_id DESC) AS n
        FROM feed) WHERE n = 1
),
current_projects AS (
    SELECT coalesce(w.project_id, p.project_id) AS project_id,
           CASE WHEN w.project_id IS NOT NULL THEN w.instances ELSE p.instances END AS instances
    FROM projects p FULL OUTER JOIN winner w ON p.project_id = w.project_id
),
members AS (SELECT DISTINCT project_id, unnest(instances) AS instance_id FROM current_projects)
SELECT project_id, instance_id, project_id = min(project_id) OVER (PARTITION BY instance_id) AS owner
FROM members
