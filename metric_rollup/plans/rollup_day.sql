-- The day tier built from raw samples through its child tiers (orphans dropped).
WITH $clean_samples, $owners, $hourly_rows, $rollup_tiers
SELECT * FROM tier_day
