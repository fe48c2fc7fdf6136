-- Instances with sorted, repeat-free parameter sets (null lists become empty).
SELECT instance_id, name, list_sort(list_distinct(coalesce(parameters, []::BIGINT[]))) AS parameters
FROM instances
