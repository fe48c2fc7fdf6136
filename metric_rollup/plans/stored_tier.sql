-- Fragment: $out = the $tag tier rolled up from the $child rows of $source at or after the
-- cutoff, slot average = sum of the child averages / $divisor.
${out}_groups AS (
    SELECT project_id, instance_id, parameter_id,
           timezone('UTC', date_trunc('$unit', timezone('UTC', time))) AS time,
           bool_or(isnan(max_value) OR isnan(min_value) OR isnan(avg_value) OR isnan(sum_value)) AS has_nan,
           max(max_value) AS mx, min(min_value) AS mn, sum(sum_value) AS total, sum(avg_value) AS avg_total
    FROM $source
    WHERE time_period = '$child' AND time $op $cutoff
    GROUP BY ALL
),
$out AS (
    SELECT project_id, instance_id, parameter_id, time, '$tag' AS time_period,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mx END AS max_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mn END AS min_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE avg_total / $divisor END AS avg_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total END AS sum_value
    FROM ${out}_groups
)
