-- Every stored sample as it is.
SELECT instance_id, parameter_id, time, time_period, value, received_at FROM raw_data
