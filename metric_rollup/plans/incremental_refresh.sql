-- The store after a refresh of all five tiers, each tier upserted before the next reads it.
WITH $clean_samples, $owners, $hourly_rows, $refresh_chain
SELECT * FROM store_year
