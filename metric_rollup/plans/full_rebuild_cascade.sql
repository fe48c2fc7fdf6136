-- The store after a full rebuild: exactly the five tiers built from raw samples.
WITH $clean_samples, $owners, $hourly_rows, $rollup_tiers
SELECT * FROM tier_hour UNION ALL SELECT * FROM tier_day UNION ALL SELECT * FROM tier_week
UNION ALL SELECT * FROM tier_month UNION ALL SELECT * FROM tier_year
