-- All five tiers, each hour under the lowest project that lists the machine at the hour's end.
WITH $clean_samples,
sample_hours AS (
    SELECT instance_id, parameter_id, value, timezone('UTC', date_trunc('hour', timezone('UTC', time))) AS time FROM clean
),
versions AS (
    SELECT project_id, instances, TIMESTAMPTZ '1900-01-01 00:00:00+00' AS since, -1 AS update_id FROM projects
    UNION ALL
    SELECT project_id, instances, updated_at, update_id FROM project_updates
),
in_force AS (
    SELECT h.time, v.project_id, v.instances
    FROM (SELECT DISTINCT time FROM sample_hours) h JOIN versions v ON v.since <= h.time + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY h.time, v.project_id ORDER BY v.since DESC, v.update_id DESC) = 1
),
owner_then AS (
    SELECT time, instance_id, min(project_id) AS project_id
    FROM (SELECT time, project_id, unnest(instances) AS instance_id FROM in_force) GROUP BY ALL
),
hour_groups AS (
    SELECT o.project_id, s.instance_id, s.parameter_id, s.time,
           bool_or(isnan(value)) AS has_nan, max(value) AS mx, min(value) AS mn, sum(value) AS total
    FROM sample_hours s JOIN owner_then o ON o.instance_id = s.instance_id AND o.time = s.time GROUP BY ALL
),
tier_hour AS (
    SELECT project_id, instance_id, parameter_id, time, '1h' AS time_period,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mx END AS max_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mn END AS min_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total / 60 END AS avg_value,
           CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total END AS sum_value
    FROM hour_groups
),
$rollup_tiers
SELECT * FROM tier_hour UNION ALL SELECT * FROM tier_day UNION ALL SELECT * FROM tier_week
UNION ALL SELECT * FROM tier_month UNION ALL SELECT * FROM tier_year
