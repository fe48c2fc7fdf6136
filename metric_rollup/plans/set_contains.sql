-- Each sampled series (all tags): does the instance declare the parameter?
SELECT s.instance_id, s.parameter_id, coalesce(list_contains(i.parameters, s.parameter_id), false) AS declared
FROM (SELECT DISTINCT instance_id, parameter_id FROM raw_data) s
LEFT JOIN instances i USING (instance_id)
