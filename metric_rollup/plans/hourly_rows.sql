-- Fragment: 1h rows of the clean samples (CTE `clean`) with owners (CTE `owner`); orphans dropped.
hourly_measures AS (
    SELECT instance_id, parameter_id,
           timezone('UTC', date_trunc('hour', timezone('UTC', time))) AS time,
           bool_or(isnan(value)) AS has_nan, max(value) AS mx, min(value) AS mn, sum(value) AS total
    FROM clean GROUP BY ALL
),
tier_hour AS (
    SELECT o.project_id, h.instance_id, h.parameter_id, h.time, '1h' AS time_period,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mx END AS max_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mn END AS min_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total / 60 END AS avg_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total END AS sum_value
    FROM hourly_measures h JOIN owner o USING (instance_id)
)
