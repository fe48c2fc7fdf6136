-- Unbroken periods in which machines of a project are in alarm, from readings out of range.
WITH $clean_samples, $owners,
alarm AS (
    SELECT o.project_id, c.instance_id, c.parameter_id, c.time AS begins, c.time + INTERVAL ($alarm_minutes) MINUTE AS ends
    FROM clean c JOIN parameters p USING (parameter_id) JOIN owner o USING (instance_id)
    WHERE isnan(c.value) OR c.value < p.min_value OR c.value > p.max_value
),
marked AS (
    SELECT *, coalesce(begins > max(ends) OVER (PARTITION BY project_id ORDER BY begins, instance_id, parameter_id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM alarm
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY project_id ORDER BY begins, instance_id, parameter_id) AS incident FROM marked
),
-- The number of machines in alarm can only peak when an alarm begins.
peaks AS (
    SELECT n.project_id, n.incident, n.begins, count(DISTINCT a.instance_id) AS machines
    FROM (SELECT DISTINCT project_id, incident, begins FROM numbered) n
    JOIN alarm a ON a.project_id = n.project_id AND a.begins <= n.begins AND a.ends > n.begins
    GROUP BY ALL
)
SELECT project_id, min(begins) AS started_at, max(ends) AS ended_at, count(*) AS violations,
       count(DISTINCT instance_id) AS instances, count(DISTINCT parameter_id) AS parameters,
       (SELECT max(machines) FROM peaks p WHERE p.project_id = n.project_id AND p.incident = n.incident) AS peak_instances
FROM numbered n GROUP BY project_id, incident
