-- Hours after the training end whose mean is more than three deviations from the hour-of-day baseline.
WITH $clean_samples,
hours AS (
    SELECT instance_id, parameter_id, timezone('UTC', date_trunc('hour', timezone('UTC', time))) AS hour_start,
           avg(value) AS hourly_mean
    FROM clean WHERE NOT isnan(value) GROUP BY ALL
),
tagged AS (SELECT *, hour(timezone('UTC', hour_start)) AS hod FROM hours),
baseline AS (
    SELECT instance_id, parameter_id, hod, avg(hourly_mean) AS baseline_mean, stddev_pop(hourly_mean) AS baseline_std
    FROM tagged WHERE hour_start < $train_end GROUP BY ALL
    HAVING count(*) >= 10 AND stddev_pop(hourly_mean) > 0
),
scored AS (
    SELECT t.instance_id, t.parameter_id, t.hour_start, t.hourly_mean, b.baseline_mean, b.baseline_std,
           (t.hourly_mean - b.baseline_mean) / b.baseline_std AS z
    FROM tagged t JOIN baseline b USING (instance_id, parameter_id, hod)
    WHERE t.hour_start >= $train_end
)
SELECT * FROM scored WHERE abs(z) > 3
