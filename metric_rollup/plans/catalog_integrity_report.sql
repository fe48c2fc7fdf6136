-- The catalog's dirt, one row per finding.
WITH p_items AS (SELECT project_id AS id, unnest(instances) AS member FROM projects),
i_items AS (SELECT instance_id AS id, unnest(parameters) AS member FROM instances)
SELECT 'projects' AS "table", id, 'repeated_member' AS problem, member FROM p_items GROUP BY id, member HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'projects', id, 'unknown_member', member FROM p_items
WHERE member NOT IN (SELECT instance_id FROM instances)
UNION ALL
SELECT 'projects', project_id, 'empty_set', NULL FROM projects WHERE instances IS NOT NULL AND len(instances) = 0
UNION ALL
SELECT 'projects', project_id, 'null_set', NULL FROM projects WHERE instances IS NULL
UNION ALL
SELECT 'projects', project_id, 'null_name', NULL FROM projects WHERE name IS NULL
UNION ALL
SELECT 'instances', id, 'repeated_member', member FROM i_items GROUP BY id, member HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'instances', id, 'unknown_member', member FROM i_items
WHERE member NOT IN (SELECT parameter_id FROM parameters)
UNION ALL
SELECT 'instances', instance_id, 'empty_set', NULL FROM instances WHERE parameters IS NOT NULL AND len(parameters) = 0
UNION ALL
SELECT 'instances', instance_id, 'null_set', NULL FROM instances WHERE parameters IS NULL
UNION ALL
SELECT 'instances', instance_id, 'null_name', NULL FROM instances WHERE name IS NULL
