-- Instances listed by two or more projects, with their owner.
WITH $owners
SELECT instance_id, list_sort(list(project_id)) AS project_ids, min(project_id) AS owner_project_id
FROM members GROUP BY instance_id HAVING count(*) >= 2
