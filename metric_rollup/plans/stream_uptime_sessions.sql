-- Longest runs of a machine's sample times that are at most 15 minutes apart.
WITH seen AS (SELECT DISTINCT instance_id, time FROM raw_data WHERE instance_id IS NOT NULL AND time IS NOT NULL),
marked AS (
    SELECT *, coalesce(time - lag(time) OVER machine > INTERVAL 15 MINUTE, true) AS begins
    FROM seen WINDOW machine AS (PARTITION BY instance_id ORDER BY time)
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY instance_id ORDER BY time) AS uptime FROM marked)
SELECT instance_id, min(time) AS started_at, max(time) AS last_seen_at FROM numbered GROUP BY instance_id, uptime
