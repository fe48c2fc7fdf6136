-- Each known or listed instance with its projects, owner and declared parameters.
WITH $owners,
listed AS (
    SELECT instance_id, list_sort(list(project_id)) AS project_ids, min(project_id) AS owner_project_id
    FROM members GROUP BY instance_id
)
SELECT coalesce(i.instance_id, l.instance_id) AS instance_id, i.name,
       coalesce(l.project_ids, []::BIGINT[]) AS project_ids, l.owner_project_id,
       list_sort(list_distinct(coalesce(i.parameters, []::BIGINT[]))) AS parameter_ids,
       coalesce((SELECT list_sort(list(p.parameter_id)) FROM parameters p WHERE list_contains(i.parameters, p.parameter_id)), []::BIGINT[])
           AS known_parameter_ids
FROM instances i FULL OUTER JOIN listed l ON i.instance_id = l.instance_id
