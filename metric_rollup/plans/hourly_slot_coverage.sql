-- Filled and missing minute slots per series-hour.
WITH $clean_samples
SELECT instance_id, parameter_id, timezone('UTC', date_trunc('hour', timezone('UTC', time))) AS hour_start,
       count(*) AS samples, count(DISTINCT date_trunc('minute', time))::INTEGER AS filled_minutes,
       (60 - count(DISTINCT date_trunc('minute', time)))::INTEGER AS missing_minutes
FROM clean GROUP BY ALL
