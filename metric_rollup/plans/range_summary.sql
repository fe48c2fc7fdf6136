-- Each series over a range: a stored bucket within it counts unless a coarser one covers it.
WITH buckets AS (
    SELECT *, CASE time_period WHEN '1Y' THEN 4 WHEN '1M' THEN 3 WHEN '1d' THEN 2 WHEN '1h' THEN 1 END AS level,
           date_trunc(CASE time_period WHEN '1Y' THEN 'year' WHEN '1M' THEN 'month' WHEN '1d' THEN 'day' ELSE 'hour' END,
                      timezone('UTC', time)) AS first_moment,
           CASE time_period WHEN '1Y' THEN INTERVAL 1 YEAR WHEN '1M' THEN INTERVAL 1 MONTH
                            WHEN '1d' THEN INTERVAL 1 DAY ELSE INTERVAL 1 HOUR END AS length
    FROM aggregated_data WHERE time_period IN ('1Y', '1M', '1d', '1h')
),
candidates AS (
    SELECT * FROM buckets
    WHERE first_moment >= timezone('UTC', $summary_start) AND first_moment + length <= timezone('UTC', $summary_end)
),
counting AS (
    SELECT * FROM candidates c WHERE NOT EXISTS (
        SELECT 1 FROM candidates b
        WHERE b.project_id = c.project_id AND b.instance_id = c.instance_id AND b.parameter_id = c.parameter_id
          AND b.level > c.level AND b.first_moment <= c.first_moment AND c.first_moment < b.first_moment + b.length)
),
grouped AS (
    SELECT project_id, instance_id, parameter_id,
           coalesce(bool_or(coalesce(isnan(max_value), false) OR coalesce(isnan(min_value), false)
                   OR coalesce(isnan(avg_value), false) OR coalesce(isnan(sum_value), false)), false) AS has_nan,
           max(max_value) AS mx, min(min_value) AS mn, sum(sum_value) AS total
    FROM counting GROUP BY ALL
)
SELECT project_id, instance_id, parameter_id,
       CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mx END AS max_value,
       CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mn END AS min_value,
       CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total / date_diff('minute', $summary_start, $summary_end) END AS avg_value,
       CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total END AS sum_value
FROM grouped
