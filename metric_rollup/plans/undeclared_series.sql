-- Sampled series the catalog does not declare, with the first failing check.
WITH $clean_samples,
per_series AS (SELECT instance_id, parameter_id, count(*) AS samples FROM clean GROUP BY ALL),
checked AS (
    SELECT s.*,
           CASE WHEN i.instance_id IS NULL THEN 'unknown_instance'
                WHEN p.parameter_id IS NULL THEN 'unknown_parameter'
                WHEN NOT coalesce(list_contains(i.parameters, s.parameter_id), false) THEN 'undeclared'
           END AS reason
    FROM per_series s
    LEFT JOIN instances i ON i.instance_id = s.instance_id
    LEFT JOIN parameters p ON p.parameter_id = s.parameter_id
)
SELECT instance_id, parameter_id, reason, samples FROM checked WHERE reason IS NOT NULL
