-- Each metric at every pair of a place level and a time level (orphans dropped).
WITH $clean_samples, $owners,
members_of_levels AS (
    SELECT c.parameter_id, p.place_level, t.time_level, c.instance_id AS machine, c.value,
           CASE WHEN place_level <> 'fleet' THEN o.project_id END AS project_id,
           CASE WHEN place_level = 'instance' THEN c.instance_id END AS instance_id,
           CASE time_level
               WHEN '1Y' THEN timezone('UTC', date_trunc('year', timezone('UTC', c.time)))
               WHEN '1M' THEN timezone('UTC', date_trunc('month', timezone('UTC', c.time)))
               WHEN '1d' THEN timezone('UTC', date_trunc('day', timezone('UTC', c.time)))
           END AS time
    FROM clean c JOIN owner o USING (instance_id),
         (VALUES ('fleet'), ('project'), ('instance')) p(place_level),
         (VALUES ('all'), ('1Y'), ('1M'), ('1d')) t(time_level)
),
grouped AS (
    SELECT parameter_id, place_level, time_level, project_id, instance_id, time,
           count(*) AS samples, count(DISTINCT machine) AS instances, bool_or(isnan(value)) AS has_nan,
           max(value) AS mx, min(value) AS mn, sum(value) AS total
    FROM members_of_levels GROUP BY parameter_id, place_level, time_level, project_id, instance_id, time
)
SELECT parameter_id, place_level, time_level, project_id, instance_id, time, samples, instances,
       CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mx END AS max_value,
       CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE mn END AS min_value,
       CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total END AS sum_value,
       CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE total / samples END AS mean_value
FROM grouped
