-- One row per raw key (instance, parameter, tag, time): the winning version.
SELECT instance_id, parameter_id, time, time_period, value, received_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY instance_id, parameter_id, time_period, time
        ORDER BY received_at DESC, value DESC NULLS LAST) AS version
    FROM raw_data)
WHERE version = 1
