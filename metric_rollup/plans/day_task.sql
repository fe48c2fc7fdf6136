-- The store after the day run: the tier rolled up from stored child rows at or after the
-- cutoff (slot averages), upserted into the stored rollups.
WITH $stored_tier, $merge
SELECT * FROM merged
