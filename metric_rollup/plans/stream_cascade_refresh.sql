-- The store after the stream: every bucket holding a sample time of its series recomputed in
-- tier order from the current child rows, starting from the stored rollups.
WITH $clean_samples, $owners, $hourly_rows,
touched AS (
    SELECT DISTINCT o.project_id, r.instance_id, r.parameter_id, r.time
    FROM raw_data r JOIN owner o USING (instance_id)
),
$touched_chain
SELECT * FROM store_year
