-- One alert per distinct out-of-range reading, with its earliest receipt.
WITH checked AS (
    SELECT r.instance_id, r.parameter_id, r.time, r.value, r.received_at,
           CASE WHEN isnan(r.value) THEN 'nan'
                WHEN r.value < p.min_value THEN 'below'
                WHEN p.max_value IS NOT NULL AND r.value > p.max_value THEN 'above' END AS kind
    FROM raw_data r JOIN parameters p USING (parameter_id)
    -- coalesce keeps DuckDB from folding isnan() under a pushed-down IS NOT NULL
    WHERE r.time_period = '1m' AND coalesce(r.value IS NOT NULL, false)
)
SELECT instance_id, parameter_id, time, value, min(received_at) AS first_received_at, any_value(kind) AS kind
FROM checked WHERE kind IS NOT NULL
GROUP BY instance_id, parameter_id, time, value
