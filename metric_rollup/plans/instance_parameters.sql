-- Each instance with its declared parameters that have a parameters row.
WITH declared AS (SELECT DISTINCT instance_id, unnest(parameters) AS parameter_id FROM instances)
SELECT d.instance_id, d.parameter_id, p.name, p.unit, p.min_value, p.max_value
FROM declared d JOIN parameters p USING (parameter_id)
