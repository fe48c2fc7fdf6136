-- Hourly rollup of the stream: per sample key the earliest-received reading counts.
WITH first_seen AS (
    SELECT *, row_number() OVER (
        PARTITION BY instance_id, parameter_id, time
        ORDER BY received_at ASC, value DESC) AS version
    FROM raw_data
    -- coalesce keeps DuckDB from folding isnan() under a pushed-down IS NOT NULL
    WHERE time_period = '1m' AND coalesce(value IS NOT NULL, false)
),
clean AS (SELECT instance_id, parameter_id, time, value FROM first_seen WHERE version = 1),
$owners, $hourly_rows
SELECT * FROM tier_hour
