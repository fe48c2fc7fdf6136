-- Declared series with no clean sample within the threshold before the check time.
WITH $owners, $clean_samples,
declared AS (SELECT DISTINCT instance_id, unnest(parameters) AS parameter_id FROM instances),
series AS (
    SELECT DISTINCT d.instance_id, d.parameter_id
    FROM members m
    JOIN instances i ON i.instance_id = m.instance_id
    JOIN declared d ON d.instance_id = m.instance_id
    JOIN parameters p ON p.parameter_id = d.parameter_id
),
seen AS (SELECT instance_id, parameter_id, max(time) AS last_seen FROM clean WHERE time <= $stale_as_of GROUP BY ALL)
SELECT s.instance_id, s.parameter_id, seen.last_seen,
       floor((epoch_us($stale_as_of) - epoch_us(seen.last_seen)) / 60000000)::BIGINT AS minutes_silent
FROM series s LEFT JOIN seen USING (instance_id, parameter_id)
WHERE seen.last_seen IS NULL OR seen.last_seen < $stale_as_of - INTERVAL $stale_minutes MINUTE
