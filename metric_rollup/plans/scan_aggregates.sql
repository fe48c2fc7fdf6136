-- One tier of stored rollups from a start time.
SELECT * FROM aggregated_data WHERE time_period = '$scan_tag' AND time >= $scan_since
