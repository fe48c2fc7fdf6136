-- Hourly rollup of clean minute samples with the owner project (orphans dropped).
WITH $clean_samples, $owners, $hourly_rows
SELECT * FROM tier_hour
