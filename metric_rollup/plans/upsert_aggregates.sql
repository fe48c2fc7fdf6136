-- The stored rollups with a fresh hourly rollup of all clean samples upserted into them.
WITH $clean_samples, $owners, $hourly_rows, $merge
SELECT * FROM merged
