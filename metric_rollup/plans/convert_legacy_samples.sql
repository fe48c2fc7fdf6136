-- The raw store with each five-minute reading as five minute samples.
WITH stored AS (
    SELECT * FROM raw_data
    QUALIFY row_number() OVER (PARTITION BY instance_id, parameter_id, time_period, time ORDER BY received_at DESC, value DESC NULLS LAST) = 1
),
converted AS (
    SELECT instance_id, parameter_id, time, time_period, value, received_at FROM stored WHERE time_period <> '5m'
    UNION ALL
    SELECT instance_id, parameter_id, time + to_minutes(n), '1m', value, received_at
    FROM stored, (SELECT unnest(range(5)) AS n) WHERE time_period = '5m'
)
SELECT instance_id, parameter_id, time, time_period, value, received_at FROM converted
QUALIFY row_number() OVER (PARTITION BY instance_id, parameter_id, time_period, time ORDER BY received_at DESC, value DESC NULLS LAST) = 1
