-- One series (the smallest stored at the tag) at one grain over the frame, newest first.
WITH chosen AS (
    SELECT instance_id, parameter_id FROM aggregated_data WHERE time_period = '$range_tag'
    ORDER BY instance_id, parameter_id LIMIT 1
)
SELECT a.*, CAST(row_number() OVER (ORDER BY a.time DESC, a.project_id) AS INTEGER) AS position
FROM aggregated_data a JOIN chosen c USING (instance_id, parameter_id)
WHERE a.time_period = '$range_tag' AND a.time >= $range_start AND a.time < $range_end
