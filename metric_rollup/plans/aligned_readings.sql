-- Each clean sample of one metric with the latest one of another at or before it, on the same machine.
WITH $clean_samples
SELECT a.instance_id, a.time, a.value, b.time AS other_time, b.value AS other_value
FROM (SELECT * FROM clean WHERE parameter_id = $aligned) a
ASOF LEFT JOIN (SELECT * FROM clean WHERE parameter_id = $aligned_with) b
  ON a.instance_id = b.instance_id AND a.time >= b.time
