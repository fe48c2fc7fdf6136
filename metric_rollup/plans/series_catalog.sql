-- Every declared (project, instance, parameter) with catalog rows on each level.
WITH $owners,
declared AS (SELECT DISTINCT instance_id, unnest(parameters) AS parameter_id FROM instances)
SELECT DISTINCT m.project_id, m.instance_id, d.parameter_id
FROM members m
JOIN instances i ON i.instance_id = m.instance_id
JOIN declared d ON d.instance_id = m.instance_id
JOIN parameters p ON p.parameter_id = d.parameter_id
