-- Every delivered row with the first reason that applies, or 'accepted'.
WITH $owners,
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY instance_id, parameter_id, time_period, time
        ORDER BY received_at DESC, value DESC NULLS LAST) = 1 AS winner
    FROM raw_data
)
SELECT r.instance_id, r.parameter_id, r.time, r.time_period, r.value, r.received_at,
       CASE WHEN r.time_period <> '1m' THEN 'bad_period'
            WHEN NOT r.winner THEN 'superseded'
            WHEN r.value IS NULL THEN 'null_value'
            WHEN i.instance_id IS NULL THEN 'unknown_instance'
            WHEN o.instance_id IS NULL THEN 'orphan'
            WHEN p.parameter_id IS NULL THEN 'unknown_parameter'
            WHEN NOT coalesce(list_contains(i.parameters, r.parameter_id), false) THEN 'undeclared'
            WHEN isnan(r.value) OR r.value < p.min_value OR (p.max_value IS NOT NULL AND r.value > p.max_value)
                THEN 'out_of_range'
            ELSE 'accepted' END AS reason
FROM ranked r
LEFT JOIN instances i ON i.instance_id = r.instance_id
LEFT JOIN owner o ON o.instance_id = r.instance_id
LEFT JOIN parameters p ON p.parameter_id = r.parameter_id
