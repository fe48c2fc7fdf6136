-- Fragment: the day, week, month and year tiers above `tier_hour`, closed-form averages.
day_groups AS (
    SELECT project_id, instance_id, parameter_id,
           timezone('UTC', date_trunc('day', timezone('UTC', time))) AS time,
           bool_or(isnan(max_value) OR isnan(min_value) OR isnan(avg_value) OR isnan(sum_value)) AS has_nan,
           max(max_value) AS mx, min(min_value) AS mn, sum(sum_value) AS total, sum(avg_value) AS avg_total
    FROM tier_hour GROUP BY ALL
),
tier_day AS (
    SELECT project_id, instance_id, parameter_id, time, '1d' AS time_period,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mx END AS max_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mn END AS min_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total / 1440 END AS avg_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total END AS sum_value
    FROM day_groups
),
week_groups AS (
    SELECT project_id, instance_id, parameter_id,
           timezone('UTC', date_trunc('week', timezone('UTC', time))) AS time,
           bool_or(isnan(max_value) OR isnan(min_value) OR isnan(avg_value) OR isnan(sum_value)) AS has_nan,
           max(max_value) AS mx, min(min_value) AS mn, sum(sum_value) AS total
    FROM tier_day GROUP BY ALL
),
tier_week AS (
    SELECT project_id, instance_id, parameter_id, time, '1w' AS time_period,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mx END AS max_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mn END AS min_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total / 10080 END AS avg_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total END AS sum_value
    FROM week_groups
),
month_groups AS (
    SELECT project_id, instance_id, parameter_id,
           timezone('UTC', date_trunc('month', timezone('UTC', time))) AS time,
           bool_or(isnan(max_value) OR isnan(min_value) OR isnan(avg_value) OR isnan(sum_value)) AS has_nan,
           max(max_value) AS mx, min(min_value) AS mn, sum(sum_value) AS total
    FROM tier_day GROUP BY ALL
),
tier_month AS (
    SELECT project_id, instance_id, parameter_id, time, '1M' AS time_period,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mx END AS max_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mn END AS min_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE
                ELSE total / (1440 * day(last_day(timezone('UTC', time)))) END AS avg_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total END AS sum_value
    FROM month_groups
),
year_groups AS (
    SELECT project_id, instance_id, parameter_id,
           timezone('UTC', date_trunc('year', timezone('UTC', time))) AS time,
           bool_or(isnan(max_value) OR isnan(min_value) OR isnan(avg_value) OR isnan(sum_value)) AS has_nan,
           max(max_value) AS mx, min(min_value) AS mn, sum(sum_value) AS total, sum(avg_value) AS avg_total
    FROM tier_month GROUP BY ALL
),
tier_year AS (
    SELECT project_id, instance_id, parameter_id, time, '1Y' AS time_period,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mx END AS max_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mn END AS min_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE avg_total / 12 END AS avg_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total END AS sum_value
    FROM year_groups
)
