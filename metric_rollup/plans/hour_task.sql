-- The store after the hourly run: 1h rows of clean samples at or after the hour cutoff,
-- upserted into the stored rollups.
WITH $clean_samples, $owners, $hourly_rows, $merge
SELECT * FROM merged
