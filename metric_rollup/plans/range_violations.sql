-- Clean samples outside their parameter's range.
WITH $clean_samples,
checked AS (
    SELECT c.instance_id, c.parameter_id, c.time, c.value, p.min_value, p.max_value,
           CASE WHEN isnan(c.value) THEN 'nan'
                WHEN c.value < p.min_value THEN 'below'
                WHEN p.max_value IS NOT NULL AND c.value > p.max_value THEN 'above' END AS kind
    FROM clean c JOIN parameters p USING (parameter_id)
)
SELECT * FROM checked WHERE kind IS NOT NULL
