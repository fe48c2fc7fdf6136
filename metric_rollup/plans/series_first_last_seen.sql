-- Life of each series: first and last clean sample, count and distinct minutes.
WITH $clean_samples
SELECT instance_id, parameter_id, min(time) AS first_time, max(time) AS last_time, count(*) AS samples,
       count(DISTINCT date_trunc('minute', time)) AS distinct_minutes
FROM clean GROUP BY ALL
