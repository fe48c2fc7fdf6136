-- Metric definitions after the whole change feed: each id's latest change replaces its row.
WITH feed AS (SELECT DISTINCT ON (update_id) * FROM parameter_updates ORDER BY update_id),
winner AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY parameter_id ORDER BY updated_at DESC, update_id DESC) AS n
        FROM feed) WHERE n = 1
),
merged AS (
    SELECT parameter_id, name, unit, min_value, max_value FROM winner
    UNION ALL
    SELECT parameter_id, name, unit, min_value, max_value FROM parameters WHERE parameter_id NOT IN (SELECT parameter_id FROM winner)
)
SELECT parameter_id, name, unit, min_value, max_value FROM merged
