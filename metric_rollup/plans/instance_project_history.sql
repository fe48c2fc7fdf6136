-- Instances stored under two or more projects, per (instance, project).
WITH per_pair AS (
    SELECT instance_id, project_id, count(*) AS rows, min(time) AS first_time, max(time) AS last_time
    FROM aggregated_data GROUP BY ALL
)
SELECT * FROM per_pair
WHERE instance_id IN (SELECT instance_id FROM per_pair GROUP BY instance_id HAVING count(*) >= 2)
