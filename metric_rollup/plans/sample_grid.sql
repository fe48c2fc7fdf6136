-- Every minute slot of the grid frame for every declared series.
WITH $owners,
declared AS (SELECT DISTINCT instance_id, unnest(parameters) AS parameter_id FROM instances),
series AS (
    SELECT DISTINCT d.instance_id, d.parameter_id
    FROM members m
    JOIN instances i ON i.instance_id = m.instance_id
    JOIN declared d ON d.instance_id = m.instance_id
    JOIN parameters p ON p.parameter_id = d.parameter_id
)
SELECT s.instance_id, s.parameter_id, g.time
FROM series s,
     (SELECT unnest(generate_series($grid_start, $grid_end - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS time) g
