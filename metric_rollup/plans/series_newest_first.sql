-- Stored rollups with their position in their series and grain, newest first.
SELECT *, CAST(row_number() OVER (
    PARTITION BY project_id, instance_id, parameter_id, time_period ORDER BY time DESC) AS INTEGER) AS position
FROM aggregated_data
