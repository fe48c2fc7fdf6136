-- Stored rollups of one tier, by exact tag.
SELECT * FROM aggregated_data WHERE time_period = '$period_tag'
