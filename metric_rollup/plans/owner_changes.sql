-- Machines whose lowest listing project differs before and after an update time.
WITH feed AS (SELECT DISTINCT ON (update_id) * FROM project_updates ORDER BY update_id),
times AS (SELECT DISTINCT updated_at AS t FROM feed UNION ALL SELECT TIMESTAMPTZ '0001-01-01 00:00:00+00'),
versions AS (
    SELECT project_id, instances, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS t, -1 AS update_id FROM projects
    UNION ALL SELECT project_id, instances, updated_at, update_id FROM feed
),
in_effect AS (
    SELECT times.t, v.project_id, arg_max(coalesce(v.instances, []::BIGINT[]), (v.t, v.update_id)) AS instances
    FROM times JOIN versions v ON v.t <= times.t GROUP BY ALL
),
owner AS (
    SELECT t, instance_id, min(project_id) AS project_id
    FROM (SELECT t, project_id, unnest(instances) AS instance_id FROM in_effect) WHERE instance_id IS NOT NULL GROUP BY ALL
),
every AS (
    SELECT i.instance_id, times.t, o.project_id
    FROM (SELECT DISTINCT instance_id FROM owner) i CROSS JOIN times
    LEFT JOIN owner o ON o.instance_id = i.instance_id AND o.t = times.t
),
steps AS (SELECT *, lag(project_id) OVER (PARTITION BY instance_id ORDER BY t) AS before FROM every)
SELECT instance_id, t AS changed_at, before AS from_project_id, project_id AS to_project_id
FROM steps WHERE t > TIMESTAMPTZ '0001-01-01 00:00:00+00' AND before IS DISTINCT FROM project_id
