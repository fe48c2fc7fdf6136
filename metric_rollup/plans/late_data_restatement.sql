-- Hourly rows a refresh at the given instant and lookback would add or restate.
WITH $clean_samples, $owners, $hourly_rows,
joined AS (
    SELECT n.*, s.max_value AS stored_max_value, s.min_value AS stored_min_value,
           s.avg_value AS stored_avg_value, s.sum_value AS stored_sum_value, s.project_id IS NOT NULL AS was_stored
    FROM tier_hour n LEFT JOIN aggregated_data s
      ON n.project_id = s.project_id AND n.instance_id = s.instance_id AND n.parameter_id = s.parameter_id
     AND n.time_period = s.time_period AND n.time = s.time
    WHERE n.time >= $restate_cutoff AND n.time < $restate_as_of
),
checked AS (
    SELECT *, CASE WHEN NOT was_stored THEN 'new' WHEN NOT ($same_measures) THEN 'restated' END AS status
    FROM joined
)
SELECT project_id, instance_id, parameter_id, time, time_period, max_value, min_value, avg_value, sum_value, status
FROM checked WHERE status IS NOT NULL
