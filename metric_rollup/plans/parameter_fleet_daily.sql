-- Per parameter and UTC day across all machines.
WITH $clean_samples
SELECT parameter_id, timezone('UTC', date_trunc('day', timezone('UTC', time))) AS day_start,
       count(DISTINCT instance_id) AS instances, count(*) AS samples,
       CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE max(value) END AS max_value,
       CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE min(value) END AS min_value,
       CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE sum(value) END AS sum_value,
       CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE sum(value) / count(*) END AS mean_value
FROM clean GROUP BY ALL
