-- The most recent clean sample of every series.
WITH $clean_samples
SELECT instance_id, parameter_id, time, value, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY instance_id, parameter_id ORDER BY time DESC) AS n FROM clean)
WHERE n = 1
