-- Fragment: $out = $stored with every key of $new replaced by the new row (upsert by key).
$out AS (
    SELECT s.* FROM $stored s
    WHERE NOT EXISTS (
        SELECT 1 FROM $new n
        WHERE n.project_id = s.project_id AND n.instance_id = s.instance_id
          AND n.parameter_id = s.parameter_id AND n.time_period = s.time_period AND n.time = s.time)
    UNION ALL
    SELECT * FROM $new
)
