-- Samples at or after the cutoff, no upper bound.
SELECT instance_id, parameter_id, time, time_period, value, received_at
FROM raw_data WHERE time >= $since_cutoff
