-- Per owner project, parameter and hour: machines, samples and measures of the clean samples.
WITH $clean_samples, $owners
SELECT o.project_id, c.parameter_id, timezone('UTC', date_trunc('hour', timezone('UTC', c.time))) AS hour_start,
       count(DISTINCT c.instance_id) AS instances, count(*) AS samples,
       CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE max(value) END AS max_value,
       CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE min(value) END AS min_value,
       CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE sum(value) END AS sum_value
FROM clean c JOIN owner o USING (instance_id)
GROUP BY ALL
