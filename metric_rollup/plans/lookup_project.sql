-- Each sampled instance with its owner (lowest listing project) and the number of projects listing it.
WITH $owners
SELECT r.instance_id, o.project_id, coalesce(o.projects, 0) AS projects
FROM (SELECT DISTINCT instance_id FROM raw_data) r LEFT JOIN owner o USING (instance_id)
