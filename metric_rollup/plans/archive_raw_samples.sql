-- The winning version of each key, and whether it is archived: an old minute sample of a machine
-- with a project, in an hour of the series that has a value.
WITH $owners,
stored AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY instance_id, parameter_id, time_period, time
            ORDER BY received_at DESC, value DESC NULLS LAST) AS version
        FROM raw_data)
    WHERE version = 1
),
due AS (
    SELECT DISTINCT instance_id, parameter_id, date_trunc('hour', timezone('UTC', time)) AS sample_hour
    FROM stored JOIN owner USING (instance_id)
    WHERE time_period = '1m' AND time < $archive_cutoff AND coalesce(value IS NOT NULL, false)
)
SELECT s.instance_id, s.parameter_id, s.time, s.time_period, s.value, s.received_at,
       s.time_period = '1m' AND s.time < $archive_cutoff AND d.sample_hour IS NOT NULL AS archived
FROM stored s LEFT JOIN due d ON d.instance_id = s.instance_id AND d.parameter_id = s.parameter_id
    AND d.sample_hour = date_trunc('hour', timezone('UTC', s.time))
