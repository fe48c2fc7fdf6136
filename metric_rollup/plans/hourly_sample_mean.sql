-- True hourly mean per series beside the fixed-slot average.
WITH $clean_samples
SELECT instance_id, parameter_id, timezone('UTC', date_trunc('hour', timezone('UTC', time))) AS hour_start,
       count(*) AS samples,
       CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE sum(value) / count(*) END AS mean_value,
       CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE sum(value) / 60 END AS slot_average
FROM clean GROUP BY ALL
