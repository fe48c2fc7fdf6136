-- Stored rollups without old hours whose day is stored, and old days whose week and month are.
WITH known AS (
    SELECT *, timezone('UTC', date_trunc('day', timezone('UTC', time))) AS day,
           timezone('UTC', date_trunc('week', timezone('UTC', time))) AS week, timezone('UTC', date_trunc('month', timezone('UTC', time))) AS month
    FROM aggregated_data
)
SELECT project_id, instance_id, parameter_id, time, time_period, max_value, min_value, avg_value, sum_value FROM known k
WHERE NOT (
    time_period = '1h' AND time < $hourly_cutoff
    AND (project_id, instance_id, parameter_id, day) IN (SELECT (project_id, instance_id, parameter_id, time) FROM aggregated_data WHERE time_period = '1d')
OR  time_period = '1d' AND time < $daily_cutoff
    AND (project_id, instance_id, parameter_id, week) IN (SELECT (project_id, instance_id, parameter_id, time) FROM aggregated_data WHERE time_period = '1w')
    AND (project_id, instance_id, parameter_id, month) IN (SELECT (project_id, instance_id, parameter_id, time) FROM aggregated_data WHERE time_period = '1M')
)
