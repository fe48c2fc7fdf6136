-- Rows a full rebuild would add to or change in the stored rollups.
WITH $clean_samples, $owners, $hourly_rows, $rollup_tiers,
rebuilt AS (
    SELECT * FROM tier_hour UNION ALL SELECT * FROM tier_day UNION ALL SELECT * FROM tier_week
    UNION ALL SELECT * FROM tier_month UNION ALL SELECT * FROM tier_year
),
joined AS (
    SELECT n.*, s.max_value AS stored_max_value, s.min_value AS stored_min_value,
           s.avg_value AS stored_avg_value, s.sum_value AS stored_sum_value, s.project_id IS NOT NULL AS was_stored
    FROM rebuilt n LEFT JOIN aggregated_data s
      ON n.project_id = s.project_id AND n.instance_id = s.instance_id AND n.parameter_id = s.parameter_id
     AND n.time_period = s.time_period AND n.time = s.time
),
checked AS (
    SELECT *, CASE
        WHEN NOT was_stored THEN 'added'
        WHEN NOT ($same_measures) THEN 'changed' END AS status
    FROM joined
)
SELECT project_id, instance_id, parameter_id, time_period, time, status, max_value, min_value, avg_value, sum_value,
       stored_max_value, stored_min_value, stored_avg_value, stored_sum_value
FROM checked WHERE status IS NOT NULL
